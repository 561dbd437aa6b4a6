-- The entries in each counted minute of a shop.
SELECT m.shop_id, flow_time AS time, count(*) AS num, flow, count(*) / nullif(flow, 0) AS in_rate
FROM (SELECT shop_id, flow_time, max(num) AS flow FROM people_flow GROUP BY ALL) m
JOIN entry_list e ON e.shop_id = m.shop_id AND in_time >= flow_time AND in_time < flow_time + 60
GROUP BY m.shop_id, flow_time, flow
