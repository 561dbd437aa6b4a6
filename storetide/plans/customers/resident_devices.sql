-- The residents of each shop with their share of its stays.
SELECT r.shop_id, r.mac, long_days, sum(stay) FILTER (e.mac = r.mac)::BIGINT AS total_stay,
       total_stay / sum(stay) AS stay_share
FROM resident_list r JOIN entry_list e USING (shop_id)
GROUP BY r.shop_id, r.mac, long_days
