-- The entries that follow the same mac's previous one, in another city, by less than a quarter of an hour.
SELECT mac, count(*) AS clashes, min(in_time) AS first_clash, max(in_time) AS last_clash
FROM (
    FROM (SELECT DISTINCT mac, in_time, city FROM entry_list JOIN shops USING (shop_id) WHERE city IS NOT NULL)
    WINDOW in_order AS (PARTITION BY mac ORDER BY in_time, city)
    QUALIFY in_time - lag(in_time) OVER in_order < 900 AND city <> lag(city) OVER in_order
)
GROUP BY mac
