-- Arrivals and departures per five minutes on the clock.
WITH arriving AS (
    SELECT floor(in_time / 300)::BIGINT * 300 AS time, count(*) AS n, count(*) FILTER (stay_time <= 180) AS bounced
    FROM dated_records
    GROUP BY ALL
),
leaving AS (
    SELECT floor(out_time / 300)::BIGINT * 300 AS time, count(*) AS gone
    FROM visit_records
    WHERE out_time IS NOT NULL
    GROUP BY ALL
)
SELECT time, coalesce(n, 0) AS visit_num, coalesce(bounced, 0) AS jump_num, bounced / n AS jump_rate,
       coalesce(gone, 0) AS leave_num
FROM arriving FULL JOIN leaving USING (time)
