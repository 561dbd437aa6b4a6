-- The distinct timely sightings.
SELECT DISTINCT coalesce(probe_id, '') AS probe_id, mac, t FROM timely_sightings
