-- Distinct landed rows per run date and HTTP status, with each status' share of the day.
WITH landed AS (SELECT DISTINCT * FROM raw_responses),
counted AS (SELECT run_date, http_status, count(*) AS responses FROM landed GROUP BY run_date, http_status)
SELECT run_date, http_status, responses,
       responses / sum(responses) OVER (PARTITION BY run_date) AS share
FROM counted
