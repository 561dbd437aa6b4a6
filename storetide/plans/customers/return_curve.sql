-- Each day of a customer in a shop, followed until the next such day or the end of the data.
WITH followed AS (
    SELECT category, lead(visit_date) OVER (PARTITION BY shop_id, mac ORDER BY visit_date) AS next_date,
           coalesce(next_date, (SELECT max(visit_date) FROM entry_list)) - visit_date AS waited
    FROM (SELECT DISTINCT shop_id, mac, visit_date FROM entry_list) JOIN shops USING (shop_id)
),
steps AS (
    SELECT s.category, days, count(*) AS at_risk, count(next_date) FILTER (waited = days) AS returned
    FROM (SELECT DISTINCT category, waited AS days FROM followed WHERE next_date IS NOT NULL) s
    JOIN followed f ON f.category = s.category AND waited >= days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (PARTITION BY category ORDER BY days) AS share_back FROM steps
