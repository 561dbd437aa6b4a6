-- The distribution of each shop's stays.
SELECT shop_id, count(*) AS entries, count(*) FILTER (stay <= 180) AS short_num,
       count(*) FILTER (stay BETWEEN 181 AND 1199) AS normal_num, count(*) FILTER (stay >= 1200) AS deep_num,
       avg(stay) AS avg_stay,
       list(stay ORDER BY stay)[(count(*) + 1) // 2] AS p50_stay,
       list(stay ORDER BY stay)[(count(*) * 9 + 9) // 10] AS p90_stay
FROM entry_list
GROUP BY shop_id
