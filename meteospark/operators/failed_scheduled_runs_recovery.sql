-- For each scheduled run that did not succeed, the earliest later successful run of its date.
WITH runs AS (SELECT * FROM fetch_runs WHERE "trigger" <> 'hub'),
failed AS (SELECT * FROM runs WHERE "trigger" = 'schedule' AND status <> 'succeeded'),
candidates AS (
    SELECT f.run_id, s.run_id AS recovered_by, s.started_at AS recovered_at,
           row_number() OVER (PARTITION BY f.run_id ORDER BY s.started_at, s.run_id) AS rn
    FROM failed f
    JOIN runs s ON s.run_date = f.run_date AND s.started_at > f.started_at AND s.status = 'succeeded'
)
SELECT f.run_id, f.run_date, f.status, c.recovered_by,
       (epoch_us(c.recovered_at) - epoch_us(f.started_at)) // 60000000 AS recovery_minutes
FROM failed f
LEFT JOIN candidates c ON c.run_id = f.run_id AND c.rn = 1
