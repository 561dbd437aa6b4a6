-- Visits built from scratch as of the cut and as of the end, then compared.
WITH heard AS (
    SELECT false AS is_new, mac, t
    FROM sighting_rows
    WHERE received_at <= (SELECT max(received_at) FROM probe_log) - INTERVAL 24 HOUR
    UNION SELECT true, mac, t FROM sighting_rows
),
silences AS (SELECT *, t - lag(t) OVER (PARTITION BY is_new, mac ORDER BY t) AS silence FROM heard),
v AS (
    SELECT is_new, mac, min(t) AS in_time, max(t) AS out_time
    FROM (SELECT *, count(*) FILTER (silence > 300) OVER (PARTITION BY is_new, mac ORDER BY t) AS visit FROM silences)
    GROUP BY is_new, mac, visit
)
SELECT mac, in_time,
       CASE WHEN bool_and(is_new) THEN 'insert' WHEN bool_or(is_new) THEN 'update' ELSE 'delete' END AS change_kind,
       max(out_time) FILTER (NOT is_new) AS old_out_time, max(out_time) FILTER (is_new) AS new_out_time
FROM v
GROUP BY mac, in_time
HAVING old_out_time IS DISTINCT FROM new_out_time
