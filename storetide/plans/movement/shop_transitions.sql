-- Neighbouring entries of a mac in different shops on one date.
WITH steps AS (
    SELECT mac, lag(shop_id) OVER in_order AS from_shop, shop_id AS to_shop,
           in_time - lag(in_time) OVER in_order AS seconds
    FROM entry_list
    WINDOW in_order AS (PARTITION BY mac, visit_date ORDER BY in_time, shop_id)
)
SELECT from_shop, to_shop, count(*) AS moves, count(DISTINCT mac) AS devices, avg(seconds) AS avg_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_shop) AS share
FROM steps
WHERE from_shop <> to_shop
GROUP BY from_shop, to_shop
