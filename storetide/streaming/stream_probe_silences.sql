-- The runs of a probe's contacts that ended more than two hours before its next, or before anyone's last.
WITH contacts AS (
    SELECT *, t - lag(t) OVER (PARTITION BY probe_id ORDER BY t) AS silence
    FROM (SELECT DISTINCT probe_id, epoch(date_trunc('second', received_at))::BIGINT AS t FROM probe_uploads)
)
SELECT probe_id, min(t) AS up_since, max(t) AS silent_from
FROM (SELECT *, count(*) FILTER (silence > 7200) OVER (PARTITION BY probe_id ORDER BY t) AS run FROM contacts)
GROUP BY probe_id, run
HAVING (SELECT max(t) FROM contacts) - max(t) > 7200
