-- The registry as computed from all loads at once.
SELECT mac, min(in_time) AS first_in, max(in_time) AS last_in,
       first(shop_id ORDER BY in_time, shop_id) AS first_shop_id,
       first(shop_id ORDER BY in_time DESC, shop_id) AS last_shop_id,
       max(stay_time) AS longest_stay, min(loaded_at)::DATE AS known_since
FROM dated_records
WHERE stay_time > 0 AND mac IS NOT NULL
GROUP BY mac
