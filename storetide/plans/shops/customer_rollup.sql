-- Every entry counted under each of its places and periods.
WITH spread AS (
    SELECT mac, place_level, period_kind, date_trunc(period_kind, visit_date)::DATE AS period_start,
           CASE place_level WHEN 'shop' THEN shop_id::VARCHAR WHEN 'mall' THEN mall_id::VARCHAR
                            WHEN 'city' THEN city ELSE 'all' END AS place
    FROM entry_list LEFT JOIN shops USING (shop_id),
         (VALUES ('shop'), ('mall'), ('city'), ('all')) AS levels(place_level),
         (VALUES ('day'), ('week'), ('month')) AS kinds(period_kind)
)
SELECT place_level, place, period_kind, period_start, count(*) AS entries, count(DISTINCT mac) AS customers
FROM spread
WHERE place IS NOT NULL
GROUP BY ALL
