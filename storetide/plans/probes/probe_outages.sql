-- Successive contacts of a probe that lie more than two hours apart.
WITH uploaded AS (SELECT probe_id, epoch(date_trunc('second', received_at))::BIGINT AS t FROM probe_uploads),
contacts AS (
    SELECT probe_id, t FROM uploaded
    UNION
    SELECT probe_id, unnest((SELECT [min(t), max(t)] FROM uploaded))
    FROM (SELECT probe_id FROM probes UNION SELECT probe_id FROM uploaded)
)
SELECT probe_id, t AS silent_from, lead(t) OVER (PARTITION BY probe_id ORDER BY t) AS silent_to,
       silent_to - silent_from AS silent_seconds, shop_id
FROM contacts LEFT JOIN probes USING (probe_id)
QUALIFY silent_seconds > 7200
