-- Distinct macs per date and kind of address.
WITH heard AS (
    SELECT DISTINCT mac, make_timestamp(t * 1000000)::DATE AS seen_date,
           CASE WHEN NOT regexp_full_match(mac, '([0-9a-fA-F]{2}:){5}[0-9a-fA-F]{2}') THEN 'invalid'
                WHEN regexp_matches(mac, '^.[2367abefABEF]') THEN 'private' ELSE 'factory' END AS mac_kind
    FROM sighting_rows
),
firsts AS (SELECT mac, min(seen_date) AS first_date FROM heard GROUP BY mac)
SELECT seen_date, mac_kind, count(*) AS devices, count(*) FILTER (first_date < seen_date) AS seen_before,
       count(*) / sum(count(*)) OVER (PARTITION BY seen_date) AS share
FROM heard JOIN firsts USING (mac)
GROUP BY seen_date, mac_kind
