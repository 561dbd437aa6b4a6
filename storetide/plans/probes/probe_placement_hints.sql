-- The shop that most often heard the same device in the same minute as a probe without a shop.
WITH heard AS (
    SELECT probe_id, shop_id, mac, t // 60 AS slot
    FROM sighting_rows LEFT JOIN probes USING (probe_id)
    WHERE probe_id <> '' AND mac <> '02:00:00:00:00:00'
),
ballots AS (
    SELECT a.probe_id, min(b.shop_id) AS shop_id
    FROM heard a JOIN heard b USING (mac, slot)
    WHERE a.shop_id IS NULL
    GROUP BY a.probe_id, mac, slot
    HAVING count(DISTINCT b.shop_id) = 1
)
SELECT probe_id, shop_id, count(*) AS votes, count(*) / sum(count(*)) OVER (PARTITION BY probe_id) AS share
FROM ballots
GROUP BY probe_id, shop_id
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY count(*) DESC, shop_id) = 1
