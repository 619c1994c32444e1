-- Keys fetched on a run date that produced no valid observation that day.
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
), landed AS (
    SELECT DISTINCT * FROM raw_responses
), attempts AS (
    SELECT run_date, replace(lower(requested_city), ' ', '_') || '_weather' AS source_key,
        count(*) AS attempts,
        arg_max(http_status, (fetched_at, seq, run_id)) AS last_http_status,
        count(payload) > 0 AS any_payload
    FROM landed
    GROUP BY 1, 2
)
SELECT a.run_date, a.source_key, a.attempts, a.last_http_status,
    CASE WHEN a.any_payload THEN 'rejected' ELSE 'no_response' END AS reason
FROM attempts a
ANTI JOIN valid v ON v.run_date = a.run_date AND v.source_key = a.source_key
