-- Distinct and repeated sightings per date.
SELECT make_timestamp(t * 1000000)::DATE AS seen_date,
       count(DISTINCT (probe_id, mac, seen_time, rssi, range_m)) AS kept, count(*) - kept AS dropped,
       count(DISTINCT mac) AS devices, min(t) AS first_t, max(t) AS last_t
FROM sighting_rows
GROUP BY seen_date
