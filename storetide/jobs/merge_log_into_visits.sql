-- Stored visits and sightings merged as intervals.
WITH intervals AS (
    SELECT shop_id, mac, in_time AS lo, out_time AS hi, true AS is_stored
    FROM visit_records
    WHERE mac <> '' AND in_time <= out_time
    UNION SELECT shop_id, mac, t, t, false FROM shop_sightings
),
reaching AS (
    SELECT *, max(hi) OVER (
               PARTITION BY shop_id, mac ORDER BY lo RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached
    FROM intervals
)
SELECT shop_id, mac, min(lo) AS in_time, max(hi) AS out_time, max(hi) - min(lo) AS stay_time,
       CASE WHEN NOT bool_or(is_stored) THEN 'inserted'
            WHEN list_contains(list([lo, hi]) FILTER (is_stored), [min(lo), max(hi)]) THEN 'kept'
            ELSE 'updated' END AS change_kind
FROM (
    SELECT *, count(*) FILTER (lo > reached + 300) OVER (PARTITION BY shop_id, mac ORDER BY lo) AS visit FROM reaching
)
GROUP BY shop_id, mac, visit
