-- Lines per file and verdict.
SELECT file_name,
       CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
            WHEN NOT is_object THEN 'malformed'
            WHEN coalesce(mac, '') = '' THEN 'no_mac'
            WHEN NOT regexp_full_match(coalesce(seen_time, ''), '[0-9]{1,10}') THEN 'bad_time'
            WHEN NOT regexp_full_match(mac, '([0-9a-f]{2}:){5}[0-9a-f]{2}') THEN 'odd_mac'
            WHEN p.probe_id IS NULL THEN 'unknown_probe'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM parsed_lines l LEFT JOIN probes p ON p.probe_id = l.probe_id
GROUP BY ALL
