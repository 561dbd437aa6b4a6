-- Daily stay figures over the entries that are not a resident's.
SELECT visit_date, count(long_days) AS removed, count(*) FILTER (long_days IS NULL) AS entries,
       count(DISTINCT mac) FILTER (long_days IS NULL) AS customers,
       avg((stay <= 180)::INTEGER) FILTER (long_days IS NULL) AS jump_out_rate,
       avg((stay >= 1200)::INTEGER) FILTER (long_days IS NULL) AS deep_in_rate,
       avg(stay) FILTER (long_days IS NULL) AS avg_stay_time
FROM entry_list LEFT JOIN resident_list USING (shop_id, mac)
GROUP BY visit_date
