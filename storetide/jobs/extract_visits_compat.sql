-- Visits that last until the next one starts; the last sighting never starts one.
WITH placed AS (
    SELECT mac, t, row_number() OVER in_order AS position, t - lag(t) OVER in_order AS silence,
           count(*) OVER (PARTITION BY mac) AS n, max(t) OVER (PARTITION BY mac) AS last_t
    FROM sighting_rows
    WINDOW in_order AS (PARTITION BY mac ORDER BY t)
)
SELECT mac, t AS in_time, coalesce(lead(t) OVER (PARTITION BY mac ORDER BY t), last_t) AS out_time,
       out_time - in_time AS stay_time
FROM placed
WHERE position < n AND (position = 1 OR silence > 300)
