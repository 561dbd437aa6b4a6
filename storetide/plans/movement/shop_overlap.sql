-- Common customers of every two shops of a mall.
WITH known AS (
    SELECT *, count(*) OVER (PARTITION BY shop_id) AS customers
    FROM (SELECT DISTINCT shop_id, mall_id, mac FROM entry_list JOIN shops USING (shop_id))
)
SELECT a.shop_id AS shop_a, b.shop_id AS shop_b, a.mall_id, a.customers AS customers_a, b.customers AS customers_b,
       count(*) AS shared, count(*) / (a.customers + b.customers - count(*)) AS jaccard
FROM known a JOIN known b ON a.mall_id = b.mall_id AND a.mac = b.mac AND a.shop_id < b.shop_id
GROUP BY a.shop_id, b.shop_id, a.mall_id, a.customers, b.customers
