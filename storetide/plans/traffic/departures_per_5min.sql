-- Departures per five minutes; a bucket excludes its end.
WITH buckets AS (SELECT unnest(generate_series(min(out_time), max(out_time), 300)) AS time FROM log_visits)
SELECT time, count(*) AS num
FROM buckets JOIN log_visits ON out_time >= time AND out_time < time + 300
GROUP BY time
