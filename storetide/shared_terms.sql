-- The terms that the SQL statements of the queries build on. The statements say what a query returns
-- as plainly as possible, with no regard for speed, and the tests hold the Spark code against them.
WITH sighting_rows AS (
    SELECT *, TRY_CAST(seen_time AS BIGINT) AS t
    FROM probe_log
    WHERE mac <> '' AND regexp_full_match(seen_time, '[0-9]{1,10}')
),
shop_sightings AS (
    SELECT * FROM sighting_rows JOIN probes USING (probe_id) WHERE shop_id IS NOT NULL
),
timely_sightings AS (
    SELECT * FROM sighting_rows WHERE epoch_us(received_at) - t * 1000000 BETWEEN 0 AND 3600000000
),
zone_seconds AS (
    SELECT shop_id, mac, t, zone_name
    FROM shop_sightings
    WHERE zone_name IS NOT NULL AND regexp_full_match(range_m, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY shop_id, mac, t ORDER BY TRY_CAST(range_m AS INTEGER), probe_id) = 1
),
signal_points AS (
    SELECT probe_id, TRY_CAST(rssi AS INTEGER) AS y, log10(greatest(TRY_CAST(range_m AS INTEGER), 1)) AS x
    FROM probe_log
    WHERE probe_id <> '' AND regexp_full_match(rssi, '-?[0-9]{1,9}')
      AND regexp_full_match(range_m, '[0-9]{1,9}') AND TRY_CAST(range_m AS INTEGER) >= 1
),
parsed_lines AS (
    SELECT line_id, file_name, line_text, coalesce(json_type(parsed) = 'OBJECT', false) AS is_object,
           parsed ->> '$.tanzhen_id' AS probe_id, parsed ->> '$.mac' AS mac, parsed ->> '$.time' AS seen_time,
           parsed ->> '$.rssi' AS rssi, parsed ->> '$.range' AS range_m
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS parsed FROM log_lines)
),
line_sightings AS (
    SELECT *, TRY_CAST(seen_time AS BIGINT) AS t
    FROM parsed_lines
    WHERE is_object AND mac <> '' AND regexp_full_match(seen_time, '[0-9]{1,10}')
),
-- The visits of every source of sightings, under that source's gap.
source_visits AS (
    SELECT source, mac, min(t) AS in_time, max(t) AS out_time, max(t) - min(t) AS stay_time
    FROM (
        SELECT *, count(*) FILTER (silence > gap) OVER (PARTITION BY source, mac ORDER BY t) AS visit
        FROM (
            SELECT *, t - lag(t) OVER (PARTITION BY source, mac ORDER BY t) AS silence
            FROM (
                SELECT 'log' AS source, 300 AS gap, mac, t FROM sighting_rows
                UNION SELECT 'lines', 300, mac, t FROM line_sightings
                UNION SELECT 'timely', 300, mac, t FROM timely_sightings
                UNION SELECT 'events', 21600, user_id::VARCHAR, epoch(date_trunc('second', ts))::BIGINT
                      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
            )
        )
    )
    GROUP BY source, mac, visit
),
log_visits AS (
    SELECT * EXCLUDE (source) FROM source_visits WHERE source = 'log'
),
visits_in_shops AS (
    SELECT shop_id, mac, min(t) AS in_time, max(t) AS out_time, max(t) - min(t) AS stay_time,
           count(DISTINCT probe_id) AS n_probes, visit_no
    FROM (
        SELECT *, 1 + count(*) FILTER (silence > 300) OVER (PARTITION BY shop_id, mac ORDER BY t) AS visit_no
        FROM (SELECT *, t - lag(t) OVER (PARTITION BY shop_id, mac ORDER BY t) AS silence FROM shop_sightings)
    )
    GROUP BY shop_id, mac, visit_no
),
dated_records AS (
    SELECT *, make_timestamp(in_time * 1000000)::DATE AS visit_date FROM visit_records WHERE in_time IS NOT NULL
),
entry_list AS (
    SELECT mac, shop_id, in_time, visit_date, date_trunc('week', visit_date)::DATE AS week_start, max(stay_time) AS stay
    FROM dated_records
    WHERE stay_time > 0 AND mac IS NOT NULL AND shop_id IS NOT NULL
    GROUP BY ALL
),
resident_list AS (
    SELECT shop_id, mac, count(*) AS long_days
    FROM (SELECT shop_id, mac FROM entry_list GROUP BY shop_id, mac, visit_date HAVING sum(stay) >= 10800)
    GROUP BY ALL
    HAVING count(*) >= 5
),
companion_list AS (
    SELECT a.mac AS mac_a, b.mac AS mac_b,
           count(DISTINCT least(a.visit_date, b.visit_date)) AS days_together, count(*) AS times_together
    FROM entry_list a
    JOIN entry_list b ON a.shop_id = b.shop_id AND a.mac < b.mac AND abs(a.in_time - b.in_time) <= 60
    WHERE abs(a.in_time + a.stay - b.in_time - b.stay) <= 60
    GROUP BY ALL
    HAVING days_together >= 3
)
