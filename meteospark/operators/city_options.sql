-- Filter choices per run date: 'all' first, then each distinct city in first-seen order.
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
    SELECT run_date, source_key, seq, payload FROM kept
    WHERE CASE WHEN json_valid(payload) THEN
            json_type(payload) = 'OBJECT'
            AND coalesce(json_type(payload, '$.name') = 'VARCHAR', false)
            AND coalesce(json_type(payload, '$.dt') IN ('UBIGINT', 'BIGINT'), false)
            AND coalesce(json_type(payload, '$.main') = 'OBJECT', false)
          ELSE false END
), obs AS (
    SELECT run_date, source_key, seq,
        payload ->> '$.name' AS city,
        CAST(to_timestamp(CAST(payload -> '$.dt' AS BIGINT)) AS DATE) AS date,
        CASE WHEN json_type(payload, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN round(CAST(payload -> '$.main.temp' AS DOUBLE), 1) + 0.0 END AS temp,
        CASE WHEN json_type(payload, '$.main.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN round(CAST(payload -> '$.main.feels_like' AS DOUBLE), 1) + 0.0 END AS feels_like,
        CASE WHEN json_type(payload, '$.main.temp_min') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN round(CAST(payload -> '$.main.temp_min' AS DOUBLE), 1) + 0.0 END AS lo,
        CASE WHEN json_type(payload, '$.main.temp_max') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN round(CAST(payload -> '$.main.temp_max' AS DOUBLE), 1) + 0.0 END AS hi,
        CASE WHEN json_type(payload, '$.main.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(trunc(CAST(payload -> '$.main.humidity' AS DOUBLE)) AS BIGINT) END AS humidity,
        CASE WHEN json_type(payload, '$.clouds') = 'OBJECT'
              AND json_type(payload, '$.clouds.all') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(trunc(CAST(payload -> '$.clouds.all' AS DOUBLE)) AS BIGINT) END AS clouds
    FROM valid
), numeric AS (
    SELECT run_date, source_key, seq, city, date, temp, feels_like,
        concat_ws(' - ', printf('%.1f', lo), printf('%.1f', hi)) AS temp_range,
        humidity, clouds
    FROM obs
)
, cities AS (
    SELECT run_date, city, min(seq) AS first_seq FROM numeric GROUP BY run_date, city
)
SELECT run_date, 0 AS position, 'all' AS value, 'All cities' AS label FROM cities GROUP BY run_date
UNION ALL
SELECT run_date,
    CAST(row_number() OVER (PARTITION BY run_date ORDER BY first_seq, city) AS INTEGER) AS position,
    city AS value,
    upper(substr(city, 1, 1)) || lower(substr(city, 2)) AS label
FROM cities
