-- A customer's entries in one mall, chained while at most half an hour lies between them.
WITH mall_entries AS (
    SELECT *, mac = '02:00:00:00:00:00' OR EXISTS (
        FROM resident_list r JOIN shops s USING (shop_id) WHERE r.mac = e.mac AND s.mall_id = m.mall_id
    ) AS removed
    FROM entry_list e JOIN shops m USING (shop_id)
    WHERE mall_id IS NOT NULL
),
reaching AS (
    SELECT mall_id, mac, in_time, in_time + stay AS out_time, max(in_time + stay) OVER (
               PARTITION BY mall_id, mac ORDER BY in_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached
    FROM mall_entries
    WHERE NOT removed
),
trip_list AS (
    SELECT mall_id, min(in_time) AS began, max(out_time) - min(in_time) AS seconds, count(*) AS stops
    FROM (
        SELECT *, count(*) FILTER (in_time > reached + 1800) OVER (PARTITION BY mall_id, mac ORDER BY in_time) AS trip
        FROM reaching
    )
    GROUP BY mall_id, mac, trip
)
SELECT mall_id, make_timestamp(began * 1000000)::DATE AS visit_date, count(stops) AS trips,
       count(*) FILTER (stops > 1) AS multi_stop_trips, avg(stops) AS avg_stops, avg(seconds) AS avg_trip_seconds,
       count(*) FILTER (stops IS NULL) AS removed_entries
FROM (FROM trip_list UNION ALL BY NAME SELECT mall_id, in_time AS began FROM mall_entries WHERE removed)
GROUP BY ALL
