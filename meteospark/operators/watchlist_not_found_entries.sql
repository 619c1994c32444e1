-- Watch-list entries whose every answered request was a 404 (identical rows once).
WITH answered AS (
    SELECT DISTINCT * FROM raw_responses WHERE http_status IS NOT NULL
), per_key AS (
    SELECT replace(lower(requested_city), ' ', '_') || '_weather' AS source_key,
           count(*) AS responses, max(fetched_at) AS last_fetched_at
    FROM answered
    GROUP BY 1
    HAVING count(*) = count(*) FILTER (WHERE http_status = 404)
)
SELECT w.city_id, w.requested_city, k.source_key, k.responses, k.last_fetched_at
FROM watch_cities w
JOIN per_key k ON replace(lower(w.requested_city), ' ', '_') || '_weather' = k.source_key
