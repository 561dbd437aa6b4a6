-- New customers are the rise in customers so far; the rest of the day's are returning.
WITH buckets AS (SELECT unnest(generate_series(min(in_time), max(in_time), 86400)) AS time FROM log_visits)
SELECT time, count(DISTINCT mac) - count(DISTINCT mac) FILTER (in_time < time) AS new_num,
       count(DISTINCT mac) FILTER (in_time >= time) - new_num AS old_num
FROM buckets LEFT JOIN log_visits ON in_time < time + 86400 AND stay_time > 0
GROUP BY time
