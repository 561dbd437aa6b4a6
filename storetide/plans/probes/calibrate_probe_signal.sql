-- The least-squares line of each probe, with its residuals worked out one by one.
WITH fits AS (
    SELECT probe_id, count(*) AS points, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM signal_points
    GROUP BY probe_id
    HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
)
SELECT probe_id, points, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM fits JOIN signal_points USING (probe_id)
GROUP BY ALL
