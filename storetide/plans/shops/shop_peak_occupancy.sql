-- A day's peak is first reached at an arrival or at midnight, so count the macs at all of those.
WITH v AS (SELECT * FROM visit_records WHERE mac IS NOT NULL AND in_time < out_time),
moments AS (
    SELECT shop_id, in_time AS s FROM v
    UNION SELECT shop_id, unnest(generate_series(in_time // 86400, out_time // 86400)) * 86400 FROM v
)
SELECT m.shop_id, make_timestamp(s * 1000000)::DATE AS visit_date, count(DISTINCT mac) AS peak, s AS peak_time
FROM moments m JOIN v ON v.shop_id = m.shop_id AND in_time <= s AND s < out_time
GROUP BY m.shop_id, s
QUALIFY row_number() OVER (PARTITION BY m.shop_id, visit_date ORDER BY peak DESC, s) = 1
