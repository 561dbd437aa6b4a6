-- The sightings with their numbers typed.
SELECT probe_id, mac, t,
       CASE WHEN regexp_full_match(rssi, '-?[0-9]{1,9}') THEN TRY_CAST(rssi AS INTEGER) END AS rssi,
       CASE WHEN regexp_full_match(range_m, '-?[0-9]{1,9}') THEN TRY_CAST(range_m AS INTEGER) END AS range_m
FROM sighting_rows
