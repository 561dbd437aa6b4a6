-- Distinct devices and probes per grid cell and hour.
WITH heard AS (
    SELECT probe_id, geo, reading.seen_time, translate(reading.mac, ' :-', '') AS digits
    FROM (SELECT probe_id, geo, unnest(readings) AS reading FROM probe_uploads)
    WHERE abs(geo.lat) <= 90 AND abs(geo.lon) <= 180 AND NOT (geo.lat = 0 AND geo.lon = 0)
)
SELECT floor(geo.lat * 100)::INTEGER AS cell_lat, floor(geo.lon * 100)::INTEGER AS cell_lon,
       TRY_CAST(seen_time AS BIGINT) // 3600 * 3600 AS hour_start,
       count(DISTINCT lower(digits)) AS devices, count(DISTINCT probe_id) AS n_probes
FROM heard
WHERE regexp_full_match(seen_time, '[0-9]{1,10}') AND regexp_full_match(digits, '[0-9a-fA-F]{12}')
GROUP BY ALL
