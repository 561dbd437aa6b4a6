-- Each date of a shop against the same weekday in the four weeks before.
WITH dates AS (
    SELECT shop_id,
           unnest(generate_series(min(visit_date), (SELECT max(visit_date) FROM entry_list), INTERVAL 1 DAY))::DATE AS d
    FROM entry_list
    GROUP BY shop_id
),
counts AS (
    SELECT dates.shop_id, d, count(mac) AS n
    FROM dates LEFT JOIN entry_list e ON e.shop_id = dates.shop_id AND e.visit_date = d
    GROUP BY ALL
)
SELECT a.shop_id, a.d AS visit_date, a.n AS entries, median(b.n) AS baseline,
       CASE WHEN entries > baseline THEN 'high' ELSE 'low' END AS direction
FROM counts a JOIN counts b ON b.shop_id = a.shop_id AND a.d - b.d IN (7, 14, 21, 28)
GROUP BY a.shop_id, a.d, a.n
HAVING count(*) = 4 AND pow(entries - baseline, 2) > 9 * (baseline + 1)
