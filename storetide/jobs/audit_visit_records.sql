-- Each kind of fault in the stored visits, per shop.
WITH complete AS (
    SELECT *, count(DISTINCT (out_time, stay_time)) OVER (PARTITION BY shop_id, mac, in_time) AS endings,
           max(out_time) OVER (
               PARTITION BY shop_id, mac ORDER BY in_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached
    FROM dated_records
    WHERE mac IS NOT NULL AND out_time IS NOT NULL AND stay_time IS NOT NULL
),
sizes AS (SELECT shop_id, count(*) AS n_rows FROM visit_records GROUP BY shop_id)
SELECT shop_id, n_rows, n_rows - count(mac) AS incomplete, count(*) FILTER (out_time < in_time) AS backwards,
       count(*) FILTER (stay_time <> out_time - in_time) AS wrong_stay,
       count(mac) - count(DISTINCT (mac, in_time, out_time, stay_time)) FILTER (mac IS NOT NULL) AS repeated,
       count(DISTINCT (mac, in_time)) FILTER (endings > 1) AS conflicting,
       count(DISTINCT (mac, in_time)) FILTER (in_time <= reached + 300) AS too_close
FROM sizes LEFT JOIN complete USING (shop_id)
GROUP BY shop_id, n_rows
