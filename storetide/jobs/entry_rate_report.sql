-- Entries per minute, both ends included, over the counted flow of all shops.
WITH buckets AS (SELECT unnest(generate_series(min(in_time), max(in_time), 60)) AS time FROM visit_records),
passing AS (
    SELECT flow_time AS time, sum(num) AS flow
    FROM (SELECT flow_time, max(num) AS num FROM people_flow GROUP BY flow_time, shop_id)
    GROUP BY flow_time
)
SELECT time, count(*) AS num, count(*) / nullif(flow, 0) AS in_rate
FROM buckets JOIN visit_records ON in_time BETWEEN time AND time + 60 LEFT JOIN passing USING (time)
WHERE stay_time > 0
GROUP BY time, flow
