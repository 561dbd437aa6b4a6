-- Departures per five minutes; a bucket includes both its ends.
WITH buckets AS (SELECT unnest(generate_series(min(out_time), max(out_time), 300)) AS time FROM visit_records)
SELECT time, count(*) AS num
FROM buckets JOIN visit_records ON out_time BETWEEN time AND time + 300
GROUP BY time
