-- Distinct macs per minute from the first sighting on.
WITH buckets AS (SELECT unnest(generate_series(min(t), max(t), 60)) AS time FROM sighting_rows)
SELECT time, count(DISTINCT mac) AS num
FROM buckets JOIN sighting_rows ON t >= time AND t < time + 60
GROUP BY time
