-- Distinct macs per shop and date, by the length of their visits.
SELECT shop_id, make_timestamp(in_time * 1000000)::DATE AS visit_date, count(DISTINCT mac) AS heard,
       count(DISTINCT mac) FILTER (stay_time > 0) AS entered, count(DISTINCT mac) FILTER (stay_time > 180) AS stayed,
       count(DISTINCT mac) FILTER (stay_time >= 1200) AS deep, entered / heard AS in_rate, deep / heard AS deep_share
FROM visits_in_shops
GROUP BY shop_id, visit_date
