-- The latest known conditions per source key over every run date.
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
), flat AS (
    SELECT run_date, source_key, seq, payload ->> '$.name' AS city, CAST(payload -> '$.dt' AS BIGINT) AS dt,
        CASE WHEN json_type(payload, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(payload -> '$.main.temp' AS DOUBLE) END AS temp,
        CASE WHEN json_type(payload, '$.main.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(payload -> '$.main.feels_like' AS DOUBLE) END AS feels_like,
        CASE WHEN json_type(payload, '$.main.temp_min') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(payload -> '$.main.temp_min' AS DOUBLE) END AS temp_min,
        CASE WHEN json_type(payload, '$.main.temp_max') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(payload -> '$.main.temp_max' AS DOUBLE) END AS temp_max,
        CASE WHEN json_type(payload, '$.main.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(trunc(CAST(payload -> '$.main.humidity' AS DOUBLE)) AS BIGINT) END AS humidity,
        CASE WHEN json_type(payload, '$.clouds') = 'OBJECT' AND json_type(payload, '$.clouds.all') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(trunc(CAST(payload -> '$.clouds.all' AS DOUBLE)) AS BIGINT) END AS clouds
    FROM valid
)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY dt DESC, run_date DESC, seq DESC) AS rn FROM flat
)
SELECT source_key, run_date, seq, city, dt, temp, feels_like, temp_min, temp_max, humidity, clouds
FROM ranked WHERE rn = 1
