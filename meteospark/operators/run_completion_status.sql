-- Each fetch run with what it landed (identical rows once).
WITH landed AS (SELECT DISTINCT * FROM raw_responses),
per_run AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (WHERE http_status = 200) AS ok
    FROM landed
    GROUP BY run_id
)
SELECT r.run_id, r.run_date, r.status, r.trigger, r.cities_requested,
       coalesce(p.n, 0) AS rows_landed,
       coalesce(p.ok, 0) AS ok_responses,
       coalesce(p.n - p.ok, 0) AS failed_responses,
       CASE WHEN r.finished_at IS NOT NULL
            THEN (epoch_us(r.finished_at) - epoch_us(r.started_at)) // 1000000 END AS duration_seconds,
       coalesce(p.n, 0) >= r.cities_requested AND r.status = 'succeeded' AS complete
FROM fetch_runs r
LEFT JOIN per_run p USING (run_id)
