-- Daily mean temperatures of the legacy archive and the observation history where both cover a city and day.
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
), archive_days AS (
    SELECT city, CAST(to_timestamp(dt) AS DATE) AS date, avg(temp) AS archive_mean
    FROM (SELECT DISTINCT * FROM flat_archive) GROUP BY 1, 2
), raw_days AS (
    SELECT city, CAST(to_timestamp(dt) AS DATE) AS date, avg(temp) AS raw_mean FROM history GROUP BY 1, 2
)
SELECT a.city, a.date, a.archive_mean, r.raw_mean, r.raw_mean - a.archive_mean AS difference
FROM archive_days a JOIN raw_days r USING (city, date)
WHERE a.archive_mean IS NOT NULL AND r.raw_mean IS NOT NULL
