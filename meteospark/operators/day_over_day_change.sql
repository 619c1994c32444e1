-- Change of the daily mean temperature since each city's previous day with data.
WITH valid AS (
    SELECT payload FROM raw_responses
    WHERE payload IS NOT NULL AND CASE WHEN json_valid(payload) THEN
            json_type(payload) = 'OBJECT'
            AND coalesce(json_type(payload, '$.name') = 'VARCHAR', false)
            AND coalesce(json_type(payload, '$.dt') IN ('UBIGINT', 'BIGINT'), false)
            AND coalesce(json_type(payload, '$.main') = 'OBJECT', false)
          ELSE false END
), history AS (
SELECT DISTINCT
    payload ->> '$.name' AS city,
    CAST(payload -> '$.dt' AS BIGINT) AS dt,
    CASE WHEN json_type(payload, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(payload -> '$.main.temp' AS DOUBLE) END AS temp,
    CASE WHEN json_type(payload, '$.main.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(payload -> '$.main.feels_like' AS DOUBLE) END AS feels_like,
    CASE WHEN json_type(payload, '$.main.temp_min') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(payload -> '$.main.temp_min' AS DOUBLE) END AS temp_min,
    CASE WHEN json_type(payload, '$.main.temp_max') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(payload -> '$.main.temp_max' AS DOUBLE) END AS temp_max,
    CASE WHEN json_type(payload, '$.main.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(trunc(CAST(payload -> '$.main.humidity' AS DOUBLE)) AS BIGINT) END AS humidity,
    CASE WHEN json_type(payload, '$.clouds') = 'OBJECT' AND json_type(payload, '$.clouds.all') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(trunc(CAST(payload -> '$.clouds.all' AS DOUBLE)) AS BIGINT) END AS clouds
FROM valid
), daily AS (
SELECT city, CAST(to_timestamp(dt) AS DATE) AS date,
    count(*) AS observations, count(temp) AS temp_count,
    min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp, avg(humidity) AS mean_humidity
FROM history
GROUP BY 1, 2
)
, lagged AS (
    SELECT city, date, mean_temp,
        lag(date) OVER (PARTITION BY city ORDER BY date) AS prev_date,
        lag(mean_temp) OVER (PARTITION BY city ORDER BY date) AS prev_mean
    FROM daily WHERE mean_temp IS NOT NULL
)
SELECT city, date, prev_date, CAST(date - prev_date AS INTEGER) AS gap_days, mean_temp - prev_mean AS change
FROM lagged
