-- Mean stay per day.
WITH buckets AS (SELECT unnest(generate_series(min(in_time), max(in_time), 86400)) AS time FROM log_visits)
SELECT time, avg(stay_time) AS avg_stay_time
FROM buckets LEFT JOIN log_visits ON in_time >= time AND in_time < time + 86400
GROUP BY time
