-- The distinct usable readings in the first delivery of each upload.
WITH first_deliveries AS (
    SELECT * FROM probe_uploads QUALIFY received_at = min(received_at) OVER (PARTITION BY upload_id)
),
heard AS (
    SELECT *, translate(mac, ' :-', '') AS digits
    FROM (SELECT probe_id, unnest(readings, recursive := true) FROM first_deliveries)
)
SELECT DISTINCT probe_id, array_to_string(regexp_extract_all(lower(digits), '..'), ':') AS mac,
       TRY_CAST(seen_time AS BIGINT) AS t,
       CASE WHEN regexp_full_match(rssi, '-?[0-9]{1,9}') THEN TRY_CAST(rssi AS INTEGER) END AS rssi,
       CASE WHEN regexp_full_match(range_m, '-?[0-9]{1,9}') THEN TRY_CAST(range_m AS INTEGER) END AS range_m
FROM heard
WHERE regexp_full_match(digits, '[0-9a-fA-F]{12}') AND regexp_full_match(seen_time, '[0-9]{1,10}')
