-- Macs on their first date and on later ones.
SELECT visit_date, count(DISTINCT mac) FILTER (visit_date = first_date) AS new_num,
       count(DISTINCT mac) FILTER (visit_date > first_date) AS old_num
FROM (SELECT *, min(visit_date) OVER (PARTITION BY mac) AS first_date FROM entry_list)
GROUP BY visit_date
