-- Visits of at least twenty minutes, per day.
WITH buckets AS (SELECT unnest(generate_series(min(in_time), max(in_time), 86400)) AS time FROM log_visits)
SELECT time, count(*) FILTER (stay_time >= 1200) AS deep_num, count(in_time) AS visit_num,
       deep_num / nullif(visit_num, 0) AS deep_in_rate
FROM buckets LEFT JOIN log_visits ON in_time >= time AND in_time < time + 86400
GROUP BY time
