-- Bounces per five minutes of arrival; a bucket includes both its ends.
WITH buckets AS (SELECT unnest(generate_series(min(in_time), max(in_time), 300)) AS time FROM visit_records)
SELECT time, count(*) FILTER (stay_time <= 180) / count(*) AS jump_rate,
       count(*) FILTER (stay_time <= 180) AS jump_num, count(*) AS visit_num
FROM buckets JOIN visit_records ON in_time BETWEEN time AND time + 300
GROUP BY time
