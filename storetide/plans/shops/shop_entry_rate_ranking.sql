-- The three best weekly entry rates of each city.
WITH passing AS (
    SELECT shop_id, date_trunc('week', make_timestamp(flow_time * 1000000))::DATE AS week_start,
           sum(num)::BIGINT AS flow
    FROM (SELECT shop_id, flow_time, max(num) AS num FROM people_flow GROUP BY ALL)
    GROUP BY ALL
),
rates AS (
    SELECT city, week_start, shop_id, count(mac) AS entries, flow, count(mac) / flow AS in_rate
    FROM passing JOIN shops USING (shop_id) LEFT JOIN entry_list USING (shop_id, week_start)
    WHERE flow > 0 AND city IS NOT NULL
    GROUP BY city, week_start, shop_id, flow
)
SELECT city, week_start,
       row_number() OVER (PARTITION BY city, week_start ORDER BY in_rate DESC, shop_id)::INTEGER AS rank_no,
       shop_id, entries, flow, in_rate
FROM rates
QUALIFY rank_no <= 3
