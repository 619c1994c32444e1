-- The last landed payload per run date and raw-file key.
WITH keyed AS (
    SELECT *, replace(lower(requested_city), ' ', '_') || '_weather' AS source_key
    FROM raw_responses
    WHERE payload IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_date, source_key
        ORDER BY fetched_at DESC, seq DESC, run_id DESC, payload DESC) AS rn
    FROM keyed
)
SELECT run_date, source_key, requested_city, object_key, run_id, seq, http_status, payload, fetched_at
FROM ranked
WHERE rn = 1
