-- Each placed second credits its zone with the time to the next, up to the gap.
SELECT shop_id, zone_name, coalesce(sum(seconds) FILTER (seconds <= 300), 0)::BIGINT AS dwell_seconds,
       count(DISTINCT mac) AS devices
FROM (SELECT *, lead(t) OVER (PARTITION BY shop_id, mac ORDER BY t) - t AS seconds FROM zone_seconds)
GROUP BY shop_id, zone_name
