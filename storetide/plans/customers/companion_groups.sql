-- Everyone that each paired mac can reach through pairs.
WITH RECURSIVE links AS (
    SELECT mac_a AS mac, mac_b AS other FROM companion_list UNION ALL SELECT mac_b, mac_a FROM companion_list
),
reached AS (
    SELECT mac, mac AS other FROM links
    UNION
    SELECT r.mac, l.other FROM reached r JOIN links l ON l.mac = r.other
)
SELECT mac, min(other) AS group_mac, count(DISTINCT other) AS group_size FROM reached GROUP BY mac
