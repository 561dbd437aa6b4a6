-- The ten macs of each shop with the most active days.
WITH totals AS (
    SELECT shop_id, mac, count(DISTINCT visit_date) AS active_days, count(*) AS visits, sum(stay)::BIGINT AS total_stay
    FROM entry_list
    GROUP BY ALL
)
SELECT shop_id,
       row_number() OVER (PARTITION BY shop_id ORDER BY active_days DESC, total_stay DESC, mac)::INTEGER AS rank_no,
       mac, active_days, visits, total_stay
FROM totals
QUALIFY rank_no <= 10
