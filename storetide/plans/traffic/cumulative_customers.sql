-- Customers of each day, and of all days up to it.
WITH buckets AS (SELECT unnest(generate_series(min(in_time), max(in_time), 86400)) AS time FROM dated_records),
counted AS (
    SELECT time, count(DISTINCT mac) FILTER (in_time >= time) AS customers, count(DISTINCT mac) AS total_customers
    FROM buckets LEFT JOIN dated_records ON in_time < time + 86400 AND stay_time > 0
    GROUP BY time
)
SELECT time, customers, total_customers - lag(total_customers, 1, 0) OVER (ORDER BY time) AS new_num, total_customers
FROM counted
