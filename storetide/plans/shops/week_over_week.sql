-- Each date of a shop against the seven before it.
WITH dates AS (
    SELECT shop_id,
           unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE AS d
    FROM entry_list
    GROUP BY shop_id
),
counts AS (
    SELECT dates.shop_id, d, count(mac) AS n
    FROM dates LEFT JOIN entry_list e ON e.shop_id = dates.shop_id AND e.visit_date = d
    GROUP BY ALL
)
SELECT a.shop_id, a.d AS visit_date, a.n AS entries,
       a.n / nullif(max(b.n) FILTER (b.d = a.d - 1), 0) AS day_ratio,
       a.n / nullif(max(b.n) FILTER (b.d = a.d - 7), 0) AS week_ratio,
       avg(b.n) FILTER (b.d > a.d - 7) AS avg_7d
FROM counts a JOIN counts b ON b.shop_id = a.shop_id AND b.d BETWEEN a.d - 7 AND a.d
GROUP BY a.shop_id, a.d, a.n
