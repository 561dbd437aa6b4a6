-- Time away between the successive visits of each mac.
WITH v AS (
    SELECT mac, in_time, max(out_time) AS out_time
    FROM dated_records
    WHERE stay_time > 0 AND mac IS NOT NULL AND out_time IS NOT NULL
    GROUP BY ALL
),
aways AS (SELECT mac, in_time - lag(out_time) OVER (PARTITION BY mac ORDER BY in_time) AS away FROM v)
SELECT mac, count(*) AS visits, avg(seconds) AS avg_cycle, min(seconds) AS min_cycle, max(seconds) AS max_cycle
FROM (SELECT mac, CASE WHEN away < 0 THEN 0 ELSE away END AS seconds FROM aways)
GROUP BY mac
