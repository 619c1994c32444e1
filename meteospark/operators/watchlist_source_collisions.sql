-- Raw-file keys shared by two or more watch-list entries.
SELECT replace(lower(requested_city), ' ', '_') || '_weather' AS source_key,
       count(*) AS entries,
       list(city_id ORDER BY city_id) AS city_ids,
       list(DISTINCT requested_city ORDER BY requested_city) AS spellings
FROM watch_cities
GROUP BY 1
HAVING count(*) >= 2
