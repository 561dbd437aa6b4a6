-- The day report of the stored visits; a day includes both its ends.
WITH v AS (SELECT * FROM dated_records),
days AS (SELECT unnest(generate_series(min(in_time), max(in_time), 86400)) AS time FROM v),
placed AS (
    SELECT *, min(time) FILTER (stay_time > 0) OVER (PARTITION BY mac) AS first_day
    FROM days LEFT JOIN v ON in_time BETWEEN time AND time + 86400
)
SELECT time,
       count(*) FILTER (stay_time <= 180) / nullif(count(in_time), 0) AS jump_out_rate,
       count(*) FILTER (stay_time >= 1200) / nullif(count(in_time), 0) AS deep_in_rate,
       avg(stay_time) AS avg_stay_time,
       count(DISTINCT mac) FILTER (stay_time > 0 AND time = first_day) AS new_num,
       count(DISTINCT mac) FILTER (stay_time > 0 AND time > first_day) AS old_num,
       count(in_time) AS customer_num
FROM placed
GROUP BY time
