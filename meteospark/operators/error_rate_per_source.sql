-- Failures per raw-file key over the whole span (identical rows once).
WITH landed AS (SELECT DISTINCT * FROM raw_responses)
SELECT replace(lower(requested_city), ' ', '_') || '_weather' AS source_key,
       count(*) AS requests,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) / count(*) AS failure_rate,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM landed
GROUP BY 1
