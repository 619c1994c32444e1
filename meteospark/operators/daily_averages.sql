-- Exact means of the rounded temperature and of humidity per run date, with their counts.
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
        CASE WHEN json_type(payload, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN round(CAST(payload -> '$.main.temp' AS DOUBLE), 1) + 0.0 END AS temp,
        CASE WHEN json_type(payload, '$.main.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(trunc(CAST(payload -> '$.main.humidity' AS DOUBLE)) AS BIGINT) END AS humidity
    FROM valid
)
SELECT run_date,
    count(temp) AS n_temp,
    CASE WHEN count(temp) > 0
         THEN CAST(sum(CAST(round(temp * 10) AS HUGEINT)) AS DOUBLE) / (count(temp) * 10) END AS avg_temp,
    count(humidity) AS n_humidity,
    CASE WHEN count(humidity) > 0
         THEN CAST(sum(CAST(humidity AS HUGEINT)) AS DOUBLE) / count(humidity) END AS avg_humidity
FROM obs
GROUP BY run_date
