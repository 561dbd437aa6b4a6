-- Entries in each of a shop's 168 weekly hours.
WITH slots AS (
    SELECT shop_id, total, d::INTEGER AS weekday, h::INTEGER AS hour_of_day
    FROM (SELECT shop_id, count(*) AS total FROM entry_list GROUP BY shop_id), range(1, 8) AS a(d), range(24) AS b(h)
),
timed AS (
    SELECT shop_id, stay, isodow(visit_date) AS weekday, hour(make_timestamp(in_time * 1000000)) AS hour_of_day
    FROM entry_list
)
SELECT shop_id, weekday, hour_of_day, count(stay) AS entries, count(stay) / total AS share,
       avg((stay <= 180)::INTEGER) AS jump_rate
FROM slots LEFT JOIN timed USING (shop_id, weekday, hour_of_day)
GROUP BY shop_id, weekday, hour_of_day, total
