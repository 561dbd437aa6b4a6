-- Visits built anew for each gap.
WITH gaps AS (SELECT unnest([60, 120, 300, 600, 1800, 3600, 21600]) AS gap_seconds),
silences AS (SELECT mac, t, t - lag(t) OVER (PARTITION BY mac ORDER BY t) AS silence FROM sighting_rows),
numbered AS (
    SELECT *, count(*) FILTER (silence > gap_seconds) OVER (PARTITION BY gap_seconds, mac ORDER BY t) AS visit
    FROM silences, gaps
),
stays AS (SELECT gap_seconds, max(t) - min(t) AS stay FROM numbered GROUP BY gap_seconds, mac, visit)
SELECT gap_seconds, count(stay) AS visits, count(*) FILTER (stay > 0) AS entries,
       count(*) FILTER (stay <= 180) AS jump_num, count(*) FILTER (stay >= 1200) AS deep_num, avg(stay) AS avg_stay_time
FROM gaps LEFT JOIN stays USING (gap_seconds)
GROUP BY gap_seconds
