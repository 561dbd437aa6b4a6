-- Distinct macs per shop in each of the three windows that hold a sighting.
SELECT shop_id, (t // 300 - earlier) * 300 AS window_start, count(DISTINCT mac) AS devices
FROM (SELECT *, unnest([0, 1, 2]) AS earlier FROM timely_sightings JOIN probes USING (probe_id))
WHERE shop_id IS NOT NULL
GROUP BY ALL
