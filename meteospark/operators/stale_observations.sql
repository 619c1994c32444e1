-- Kept observations over six hours older than their fetch, or dated before their run date.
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
    SELECT run_date, source_key, seq, payload, fetched_at FROM kept
    WHERE CASE WHEN json_valid(payload) THEN
            json_type(payload) = 'OBJECT'
            AND coalesce(json_type(payload, '$.name') = 'VARCHAR', false)
            AND coalesce(json_type(payload, '$.dt') IN ('UBIGINT', 'BIGINT'), false)
            AND coalesce(json_type(payload, '$.main') = 'OBJECT', false)
          ELSE false END
), aged AS (
    SELECT run_date, source_key, CAST(payload -> '$.dt' AS BIGINT) AS dt, fetched_at FROM valid
)
SELECT run_date, source_key, dt, fetched_at,
    epoch_us(fetched_at) // 1000000 - dt AS age_seconds,
    CAST(to_timestamp(dt) AS DATE) < run_date AS dated_before_run
FROM aged
WHERE epoch_us(fetched_at) - dt * 1000000 > 21600000000 OR CAST(to_timestamp(dt) AS DATE) < run_date
