-- The counted flow of each minute with entries, or else its entries plus the shop's usual passers-by.
WITH entering AS (
    SELECT shop_id, in_time - (in_time - (SELECT min(in_time) FROM visit_records)) % 60 AS time, count(*) AS entries
    FROM entry_list
    GROUP BY 1, 2
),
minutes AS (
    SELECT e.shop_id, time, entries, max(num) FILTER (num > 0) AS counted
    FROM entering e LEFT JOIN people_flow f ON f.shop_id = e.shop_id AND flow_time = time
    GROUP BY ALL
)
SELECT shop_id, time, entries,
       coalesce(counted, entries + avg(greatest(counted - entries, 0)) FILTER (counted > 0) OVER same_shop) AS flow,
       counted IS NULL AS is_estimated
FROM minutes
WINDOW same_shop AS (PARTITION BY shop_id)
