-- Run dates with rows landed more than once.
WITH copies AS (
    SELECT run_id, run_date, seq, requested_city, object_key, http_status, payload, error,
           fetched_at, landed_at, count(*) AS n
    FROM raw_responses
    GROUP BY ALL
)
SELECT run_date, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM copies
GROUP BY run_date
HAVING sum(n) > count(*)
