-- Daily winners and means, from the kept payloads judged with DuckDB's JSON functions.
WITH keyed AS (
    SELECT *, replace(lower(requested_city), ' ', '_') || '_weather' AS source_key
    FROM raw_responses
    WHERE payload IS NOT NULL
), kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_date, source_key
            ORDER BY fetched_at DESC, seq DESC, run_id DESC, payload DESC) AS rn
        FROM keyed)
    WHERE rn = 1
), valid AS (
    SELECT run_date, payload FROM kept
    WHERE CASE WHEN json_valid(payload) THEN
            json_type(payload) = 'OBJECT'
            AND coalesce(json_type(payload, '$.name') = 'VARCHAR', false)
            AND coalesce(json_type(payload, '$.dt') IN ('UBIGINT', 'BIGINT'), false)
            AND coalesce(json_type(payload, '$.main') = 'OBJECT', false)
          ELSE false END
), obs AS (
    SELECT run_date,
        payload ->> '$.name' AS city,
        CASE WHEN json_type(payload, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN round(CAST(payload -> '$.main.temp' AS DOUBLE), 1) + 0.0 END AS temp,
        CASE WHEN json_type(payload, '$.main.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(trunc(CAST(payload -> '$.main.humidity' AS DOUBLE)) AS BIGINT) END AS humidity,
        CASE WHEN json_type(payload, '$.clouds') = 'OBJECT'
              AND json_type(payload, '$.clouds.all') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(trunc(CAST(payload -> '$.clouds.all' AS DOUBLE)) AS BIGINT) END AS clouds
    FROM valid
), days AS (
    SELECT run_date,
        max(temp) AS hot, min(temp) AS cold, max(humidity) AS humid, max(clouds) AS cloudy,
        sum(CAST(round(temp * 10) AS HUGEINT)) AS temp_tenths, count(temp) AS n_temp,
        sum(CAST(humidity AS HUGEINT)) AS humidity_sum, count(humidity) AS n_humidity
    FROM obs
    GROUP BY run_date
)
SELECT d.run_date,
    (SELECT min(city) FROM obs o WHERE o.run_date = d.run_date AND o.temp = d.hot) AS hottest_city,
    (SELECT min(city) FROM obs o WHERE o.run_date = d.run_date AND o.temp = d.cold) AS coldest_city,
    (SELECT min(city) FROM obs o WHERE o.run_date = d.run_date AND o.humidity = d.humid) AS most_humid_city,
    (SELECT min(city) FROM obs o WHERE o.run_date = d.run_date AND o.clouds = d.cloudy) AS cloudiest_city,
    CASE WHEN n_temp > 0
         THEN CAST(printf('%.1f', CAST(temp_tenths AS DOUBLE) / (n_temp * 10)) AS DOUBLE) END AS avg_temp,
    CASE WHEN n_humidity > 0
         THEN CAST(printf('%.1f', CAST(humidity_sum AS DOUBLE) / n_humidity) AS DOUBLE) END AS avg_humidity
FROM days d
