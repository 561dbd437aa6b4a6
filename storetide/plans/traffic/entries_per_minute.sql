-- Arrivals that stayed, per minute; a bucket excludes its end.
WITH buckets AS (SELECT unnest(generate_series(min(in_time), max(in_time), 60)) AS time FROM log_visits)
SELECT time, count(*) AS num
FROM buckets JOIN log_visits ON in_time >= time AND in_time < time + 60
WHERE stay_time > 0
GROUP BY time
