-- Visits built anew from the sightings within each distance.
WITH near AS (
    SELECT cutoff_m, mac, t, t - lag(t) OVER (PARTITION BY cutoff_m, mac ORDER BY t) AS silence
    FROM (SELECT *, unnest([5, 10, 20, 50]) AS cutoff_m FROM sighting_rows)
    WHERE regexp_full_match(range_m, '[0-9]{1,9}') AND TRY_CAST(range_m AS INTEGER) <= cutoff_m
),
numbered AS (SELECT *, count(*) FILTER (silence > 300) OVER (PARTITION BY cutoff_m, mac ORDER BY t) AS visit FROM near),
stays AS (SELECT cutoff_m, mac, min(t) AS in_time, max(t) - min(t) AS stay FROM numbered GROUP BY cutoff_m, mac, visit)
SELECT cutoff_m, make_timestamp(in_time * 1000000)::DATE AS visit_date, count(*) AS visits,
       count(DISTINCT mac) AS devices, count(*) FILTER (stay > 0) AS entries, avg(stay) AS avg_stay_time
FROM stays
GROUP BY ALL
