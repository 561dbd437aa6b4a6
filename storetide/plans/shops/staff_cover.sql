-- Between two neighbouring times at which staff come or go, or a day starts, the same staff are on duty.
WITH shifts AS (
    SELECT shop_id, mac, in_time, out_time FROM visit_records
    WHERE in_time < out_time AND mac IN (SELECT mac FROM device_labels WHERE device_kind = 'staff')
),
periods AS (
    SELECT shop_id, t, lead(t) OVER (PARTITION BY shop_id ORDER BY t) - t AS seconds
    FROM (
        SELECT shop_id, unnest([in_time, out_time]) AS t FROM shifts
        UNION SELECT shop_id, unnest(range(floor(in_time / 86400)::BIGINT * 86400, out_time, 86400)) FROM shifts
    )
),
duty AS (
    SELECT shop_id, make_timestamp(t * 1000000)::DATE AS visit_date,
           sum(seconds * staff)::BIGINT AS staff_seconds, sum(seconds)::BIGINT AS covered_seconds
    FROM (
        SELECT shop_id, t, seconds, count(DISTINCT mac) AS staff
        FROM periods JOIN shifts USING (shop_id)
        WHERE in_time <= t AND t < out_time
        GROUP BY ALL
    )
    GROUP BY ALL
),
traffic AS (
    SELECT shop_id, visit_date, count(*) AS entries, count(*) FILTER (NOT attended) AS unattended
    FROM (
        SELECT *, EXISTS (
            FROM shifts s WHERE s.shop_id = e.shop_id AND s.in_time < e.in_time + e.stay AND e.in_time < s.out_time
        ) AS attended
        FROM entry_list e
        WHERE mac NOT IN (SELECT mac FROM device_labels WHERE device_kind IN ('staff', 'fixture'))
    )
    GROUP BY ALL
)
SELECT shop_id, visit_date, coalesce(staff_seconds, 0) AS staff_seconds, coalesce(covered_seconds, 0) AS covered_seconds,
       coalesce(entries, 0) AS entries, coalesce(unattended, 0) AS unattended,
       3600 * coalesce(traffic.entries, 0) / duty.staff_seconds AS entries_per_staff_hour
FROM duty FULL JOIN traffic USING (shop_id, visit_date)
