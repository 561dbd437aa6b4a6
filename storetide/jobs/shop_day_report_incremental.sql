-- The report as computed from all loads at once.
WITH newest AS (
    SELECT *
    FROM dated_records
    WHERE mac IS NOT NULL AND stay_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mac, shop_id, in_time ORDER BY loaded_at DESC, stay_time DESC) = 1
)
SELECT shop_id, visit_date, avg((stay_time <= 180)::INTEGER) AS jump_out_rate,
       avg((stay_time >= 1200)::INTEGER) AS deep_in_rate, avg(stay_time) AS avg_stay_time,
       count(DISTINCT mac) FILTER (stay_time > 0 AND visit_date = first_date) AS new_num,
       count(DISTINCT mac) FILTER (stay_time > 0 AND visit_date > first_date) AS old_num,
       count(*) AS customer_num
FROM (SELECT *, min(visit_date) FILTER (stay_time > 0) OVER (PARTITION BY shop_id, mac) AS first_date FROM newest)
GROUP BY shop_id, visit_date
