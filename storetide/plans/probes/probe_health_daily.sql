-- Rows and delays per probe and date of receipt.
WITH delays AS (
    SELECT coalesce(probe_id, '') AS probe_id, received_at::DATE AS received_date,
           CASE WHEN mac <> '' AND regexp_full_match(seen_time, '[0-9]{1,10}')
                THEN epoch(date_trunc('second', received_at))::BIGINT - TRY_CAST(seen_time AS BIGINT) END AS delay
    FROM probe_log
)
SELECT probe_id, received_date, count(*) AS n_rows, count(*) - count(delay) AS unusable,
       count(*) FILTER (delay > 3600) AS late,
       (list(delay ORDER BY delay) FILTER (delay IS NOT NULL))[(count(delay) + 1) // 2] AS p50_delay,
       max(delay) AS max_delay, probe_id IN (SELECT probe_id FROM probes) AS registered
FROM delays
GROUP BY probe_id, received_date
