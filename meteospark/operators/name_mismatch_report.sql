-- Requested names against the service's names, per distinct differing pair.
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
    SELECT run_date, source_key, seq, payload, requested_city FROM kept
    WHERE CASE WHEN json_valid(payload) THEN
            json_type(payload) = 'OBJECT'
            AND coalesce(json_type(payload, '$.name') = 'VARCHAR', false)
            AND coalesce(json_type(payload, '$.dt') IN ('UBIGINT', 'BIGINT'), false)
            AND coalesce(json_type(payload, '$.main') = 'OBJECT', false)
          ELSE false END
), pairs AS (
    SELECT requested_city, payload ->> '$.name' AS city FROM valid
)
SELECT requested_city, city, count(*) AS observations,
    lower(requested_city) = lower(city) AS case_only,
    regexp_replace(trim(requested_city, ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g')
        = regexp_replace(trim(city, ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g') AS space_only
FROM pairs
WHERE requested_city <> city
GROUP BY requested_city, city
