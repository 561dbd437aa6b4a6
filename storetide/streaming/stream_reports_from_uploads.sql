-- The visits in the first delivery of every upload, counted in the hours in which they start and end.
WITH heard AS (
    SELECT DISTINCT shop_id, lower(translate(r.mac, ' :-', '')) AS device, TRY_CAST(r.seen_time AS BIGINT) AS t
    FROM (
        SELECT probe_id, unnest(readings) AS r
        FROM (FROM probe_uploads QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY received_at) = 1)
    ) JOIN probes USING (probe_id)
    WHERE shop_id IS NOT NULL AND regexp_full_match(r.seen_time, '[0-9]{1,10}')
      AND regexp_full_match(translate(r.mac, ' :-', ''), '[0-9a-fA-F]{12}')
),
stays AS (
    SELECT shop_id, device, min(t) AS came, max(t) AS went, went - came AS stay,
           came = min(came) FILTER (stay > 0) OVER (PARTITION BY shop_id, device) AS is_first
    FROM (
        SELECT *, count(*) FILTER (silence > 300) OVER (PARTITION BY shop_id, device ORDER BY t) AS visit
        FROM (SELECT *, t - lag(t) OVER (PARTITION BY shop_id, device ORDER BY t) AS silence FROM heard)
    )
    GROUP BY shop_id, device, visit
)
SELECT h.shop_id, t // 3600 * 3600 AS hour_start, count(DISTINCT h.device) AS flow, count(a.came) AS visit_num,
       count(*) FILTER (a.stay > 0) AS entries, count(*) FILTER (a.stay <= 180) AS jump_num,
       count(*) FILTER (a.stay >= 1200) AS deep_num, count(*) FILTER (a.is_first) AS new_num,
       count(d.went) AS leave_num, entries / flow AS in_rate
FROM heard h
LEFT JOIN stays a ON (a.shop_id, a.device, a.came) = (h.shop_id, h.device, t)
LEFT JOIN stays d ON (d.shop_id, d.device, d.went) = (h.shop_id, h.device, t)
GROUP BY 1, 2
