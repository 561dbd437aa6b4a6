-- One row per mac that was sighted.
SELECT mac, min(t) AS first_seen, max(t) AS last_seen, count(*) AS sightings,
       count(DISTINCT probe_id) FILTER (probe_id <> '') AS n_probes
FROM sighting_rows
GROUP BY mac
