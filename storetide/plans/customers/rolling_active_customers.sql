-- Distinct macs in the 1, 7 and 30 dates up to each date.
WITH dates AS (
    SELECT unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE AS today FROM entry_list
)
SELECT today AS visit_date, count(DISTINCT mac) FILTER (e.visit_date = today) AS active_1d,
       count(DISTINCT mac) FILTER (e.visit_date > today - 7) AS active_7d, count(DISTINCT mac) AS active_30d,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM dates LEFT JOIN entry_list e ON e.visit_date BETWEEN today - 29 AND today
GROUP BY today
