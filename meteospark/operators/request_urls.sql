-- Request URL of every active watch-list city: the name form-encoded in UTF-8 (space as '+',
-- letters, digits and . - * _ kept, every other byte as %XX).
SELECT city_id, seq,
    'https://weather.example/data/2.5/weather?q='
    || replace(replace(replace(url_encode(requested_city), '%20', '+'), '%2A', '*'), '~', '%7E')
    || '&units=metric' AS url
FROM watch_cities
WHERE active
