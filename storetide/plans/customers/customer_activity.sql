-- Frequency and recency of each mac.
SELECT mac, count(*) AS visits, count(DISTINCT visit_date) AS active_days, max(in_time) AS last_in,
       (SELECT max(visit_date) FROM entry_list) - max(visit_date) AS idle_days,
       CASE WHEN count(*) = 1 THEN 'low' WHEN count(*) <= 5 THEN 'medium' ELSE 'high' END AS band
FROM entry_list
GROUP BY mac
