-- Landings per object key, with the stem and folder date read from the key itself.
SELECT object_key,
       regexp_replace(regexp_extract(object_key, '[^/]*$'), '\.[^.]*$', '') AS file_stem,
       CAST(try_strptime(split_part(object_key, '/', 2), '%d-%m-%Y') AS DATE) AS folder_date,
       min(run_date) AS run_date,
       count(*) AS landings,
       count(payload) AS with_payload,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM raw_responses
GROUP BY object_key
