-- The headline count and rate of each report of the log files.
WITH v AS (
    SELECT *, min(in_time) OVER () AS origin, min(out_time) OVER () AS first_out
    FROM source_visits
    WHERE source = 'lines'
),
days AS (SELECT unnest(generate_series(min(in_time), max(in_time), 86400)) AS time FROM v),
heard AS (
    SELECT t - (t - origin) % 60 AS time, count(DISTINCT mac) AS flow
    FROM (SELECT *, min(t) OVER () AS origin FROM line_sightings)
    GROUP BY ALL
)
SELECT 'day' AS report, time, count(in_time) AS num, avg((stay_time <= 180)::INTEGER) AS rate
FROM days LEFT JOIN v ON in_time >= time AND in_time < time + 86400
GROUP BY time
UNION ALL
SELECT 'flow', time, flow, NULL FROM heard
UNION ALL
SELECT 'entry', time, count(*), count(*) / flow
FROM v JOIN heard ON time = in_time - (in_time - origin) % 60
WHERE stay_time > 0
GROUP BY time, flow
UNION ALL
SELECT 'bounce', in_time - (in_time - origin) % 300,
       count(*) FILTER (stay_time <= 180), avg((stay_time <= 180)::INTEGER)
FROM v
GROUP BY 2
UNION ALL
SELECT 'departure', out_time - (out_time - first_out) % 300, count(*), NULL FROM v GROUP BY 2
