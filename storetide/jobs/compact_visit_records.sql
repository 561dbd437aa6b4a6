-- The last statement of each usable visit, merged with those within five minutes of it.
WITH corrected AS (
    SELECT shop_id, mac, in_time, first(out_time ORDER BY loaded_at DESC, out_time DESC) AS out_time, count(*) AS n
    FROM visit_records
    WHERE mac <> '' AND in_time <= out_time
    GROUP BY shop_id, mac, in_time
),
reaching AS (
    SELECT *, max(out_time) OVER (
               PARTITION BY shop_id, mac ORDER BY in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached
    FROM corrected
)
SELECT shop_id, mac, min(in_time) AS in_time, max(out_time) AS out_time, max(out_time) - min(in_time) AS stay_time,
       sum(n)::BIGINT AS n_rows
FROM (
    SELECT *, count(*) FILTER (in_time > reached + 300) OVER (PARTITION BY shop_id, mac ORDER BY in_time) AS visit
    FROM reaching
)
GROUP BY shop_id, mac, visit
