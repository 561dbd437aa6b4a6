-- The five most frequent routes of each shop.
WITH steps AS (
    SELECT *, coalesce(t - lag(t) OVER in_order > 300, true) AS arrives, lag(zone_name) OVER in_order AS zone_before
    FROM zone_seconds
    WINDOW in_order AS (PARTITION BY shop_id, mac ORDER BY t)
),
routes AS (
    SELECT shop_id, string_agg(zone_name, '>' ORDER BY t) AS route
    FROM (SELECT *, count(*) FILTER (arrives) OVER (PARTITION BY shop_id, mac ORDER BY t) AS visit FROM steps)
    WHERE arrives OR zone_name <> zone_before
    GROUP BY shop_id, mac, visit
)
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, route)::INTEGER AS rank_no, route,
       count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY shop_id) AS share
FROM routes
GROUP BY shop_id, route
QUALIFY rank_no <= 5
