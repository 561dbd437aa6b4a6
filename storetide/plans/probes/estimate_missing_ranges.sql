-- Each probe's line of signal over distance, solved for the distance.
WITH fits AS (
    SELECT probe_id, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, min(x) AS nearest, max(x) AS farthest
    FROM signal_points
    GROUP BY probe_id
    HAVING count(*) >= 10 AND nearest < farthest AND slope <= -1
),
unmeasured AS (
    SELECT probe_id, mac, t, TRY_CAST(rssi AS INTEGER) AS rssi
    FROM sighting_rows
    WHERE regexp_full_match(rssi, '-?[0-9]{1,9}') AND NOT regexp_full_match(coalesce(range_m, ''), '[0-9]{1,9}')
)
SELECT probe_id, mac, t, rssi, pow(10, least(greatest((rssi - intercept) / slope, nearest), farthest)) AS range_m
FROM unmeasured JOIN fits USING (probe_id)
