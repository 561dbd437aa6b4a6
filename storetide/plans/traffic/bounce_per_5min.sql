-- Bounces per five minutes of arrival; a bucket excludes its end.
WITH buckets AS (SELECT unnest(generate_series(min(in_time), max(in_time), 300)) AS time FROM log_visits)
SELECT time, count(*) FILTER (stay_time <= 180) / count(*) AS jump_rate,
       count(*) FILTER (stay_time <= 180) AS jump_num, count(*) AS visit_num
FROM buckets JOIN log_visits ON in_time >= time AND in_time < time + 300
GROUP BY time
