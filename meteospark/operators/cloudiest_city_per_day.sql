-- The city with the highest cloud cover per run date; ties to the smallest name.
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
             THEN CAST(trunc(CAST(payload -> '$.main.humidity' AS DOUBLE)) AS BIGINT) END AS humidity,
        CASE WHEN json_type(payload, '$.clouds') = 'OBJECT'
              AND json_type(payload, '$.clouds.all') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(trunc(CAST(payload -> '$.clouds.all' AS DOUBLE)) AS BIGINT) END AS clouds
    FROM valid
)
, best AS (SELECT run_date, max(clouds) AS clouds FROM obs WHERE clouds IS NOT NULL GROUP BY run_date)
SELECT b.run_date, min(o.city) AS city, b.clouds
FROM best b
JOIN obs o ON o.run_date = b.run_date AND o.clouds = b.clouds
GROUP BY b.run_date, b.clouds
