-- Members of each weekly cohort that are active in each later week.
WITH members AS (SELECT mac, min(week_start) AS cohort_week FROM entry_list GROUP BY mac),
followed AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week_start) FROM entry_list) - cohort_week) // 7)) AS later
    FROM members
)
SELECT cohort_week, later::INTEGER AS weeks_later, count(DISTINCT f.mac) AS cohort_size,
       count(DISTINCT e.mac) AS active, active / cohort_size AS retention
FROM followed f LEFT JOIN entry_list e ON e.mac = f.mac AND e.week_start = cohort_week + 7 * later::INTEGER
GROUP BY cohort_week, later
