-- Entries over distinct macs heard, per minute.
WITH buckets AS (SELECT unnest(generate_series(min(t), max(t), 60)) AS time FROM sighting_rows),
heard AS (
    SELECT time, count(DISTINCT mac) AS flow
    FROM buckets JOIN sighting_rows ON t >= time AND t < time + 60
    GROUP BY time
)
SELECT time, count(*) AS num, flow, count(*) / flow AS in_rate
FROM heard JOIN log_visits ON in_time >= time AND in_time < time + 60
WHERE stay_time > 0
GROUP BY time, flow
