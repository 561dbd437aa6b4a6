-- Distinct macs per clock minute.
SELECT t // 60 * 60 AS time, count(DISTINCT mac) AS num FROM timely_sightings GROUP BY ALL
