-- Every visit written out at each mark that it covers.
WITH marks AS (
    SELECT *, unnest(generate_series(in_time // 300 - 1, out_time // 300 + 1)) * 300 AS time
    FROM visit_records
    WHERE mac IS NOT NULL
)
SELECT time, count(DISTINCT (shop_id, mac)) AS present, count(DISTINCT shop_id) AS shops_occupied
FROM marks
WHERE in_time <= time AND time < out_time
GROUP BY time
