-- One line per run date on landings, repeats, missing responses, rejects and late rows.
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
    SELECT run_date, source_key, seq, payload FROM kept
    WHERE CASE WHEN json_valid(payload) THEN
            json_type(payload) = 'OBJECT'
            AND coalesce(json_type(payload, '$.name') = 'VARCHAR', false)
            AND coalesce(json_type(payload, '$.dt') IN ('UBIGINT', 'BIGINT'), false)
            AND coalesce(json_type(payload, '$.main') = 'OBJECT', false)
          ELSE false END
), kept_n AS (
    SELECT run_date, count(*) AS kept_rows FROM kept GROUP BY run_date
), valid_n AS (
    SELECT run_date, count(*) AS valid_rows FROM valid GROUP BY run_date
), landed AS (
    SELECT run_date, count(*) AS landed_rows,
        count(DISTINCT replace(lower(requested_city), ' ', '_') || '_weather') AS source_keys
    FROM raw_responses GROUP BY run_date
), distinct_rows AS (
    SELECT run_date, count(*) AS distinct_rows,
        count(*) FILTER (WHERE payload IS NULL) AS no_response_rows,
        count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late_rows
    FROM (SELECT DISTINCT * FROM raw_responses) GROUP BY run_date
)
SELECT l.run_date, l.landed_rows, l.landed_rows - d.distinct_rows AS repeated_rows, d.no_response_rows,
    l.source_keys, coalesce(k.kept_rows, 0) AS kept_rows,
    coalesce(k.kept_rows, 0) - coalesce(v.valid_rows, 0) AS rejected_rows, d.late_rows,
    CAST(coalesce(v.valid_rows, 0) AS DOUBLE) / l.source_keys AS valid_share
FROM landed l
JOIN distinct_rows d USING (run_date)
LEFT JOIN kept_n k USING (run_date)
LEFT JOIN valid_n v USING (run_date)
