-- The newest sighting of each mac.
SELECT mac, t AS last_seen, probe_id, shop_id
FROM sighting_rows LEFT JOIN probes USING (probe_id)
QUALIFY row_number() OVER (PARTITION BY mac ORDER BY t DESC, probe_id NULLS LAST) = 1
