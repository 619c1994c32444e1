-- Distinct rows landed more than an hour after their fetch, per run date.
WITH landed AS (SELECT DISTINCT * FROM raw_responses),
late AS (
    SELECT run_date, landed_at, epoch_us(landed_at) - epoch_us(fetched_at) AS delay_us
    FROM landed
    WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
)
SELECT run_date, count(*) AS late_rows, max(delay_us) // 1000000 AS max_delay_seconds,
       max(landed_at) AS last_landed_at
FROM late
GROUP BY run_date
