-- The indicators of each shop and week, each worked out by itself.
WITH passing AS (
    SELECT shop_id, date_trunc('week', make_timestamp(flow_time * 1000000))::DATE AS week_start,
           sum(num)::BIGINT AS flow
    FROM (SELECT shop_id, flow_time, max(num) AS num FROM people_flow GROUP BY ALL)
    GROUP BY ALL
),
cycles AS (
    SELECT shop_id, week_start, avg(days) AS avg_cycle_days
    FROM (
        SELECT *, visit_date - lag(visit_date) OVER (PARTITION BY shop_id, mac ORDER BY visit_date) AS days
        FROM (SELECT DISTINCT shop_id, mac, visit_date, week_start FROM entry_list)
    )
    GROUP BY ALL
)
SELECT shop_id, week_start, flow, count(*) AS entries, count(*) / nullif(flow, 0) AS in_rate,
       count(DISTINCT mac) FILTER (week_start = first_week) AS new_num,
       count(DISTINCT mac) FILTER (week_start > first_week) AS old_num,
       count(*) / count(DISTINCT mac) AS entries_per_customer, avg_cycle_days,
       avg((stay <= 180)::INTEGER) AS jump_out_rate, avg((stay >= 1200)::INTEGER) AS deep_in_rate,
       avg(stay) AS avg_stay_time
FROM (SELECT *, min(week_start) OVER (PARTITION BY shop_id, mac) AS first_week FROM entry_list)
LEFT JOIN passing USING (shop_id, week_start)
LEFT JOIN cycles USING (shop_id, week_start)
GROUP BY shop_id, week_start, flow, avg_cycle_days
