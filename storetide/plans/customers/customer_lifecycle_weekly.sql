-- The state of every customer of a shop in every week since its first.
WITH known AS (
    SELECT shop_id, mac, min(week_start) AS first_week, list(DISTINCT week_start) AS active FROM entry_list GROUP BY ALL
),
followed AS (
    SELECT *, unnest(generate_series(first_week, (SELECT max(week_start) FROM entry_list), INTERVAL 7 DAY))::DATE AS w
    FROM known
),
states AS (SELECT *, list_contains(active, w) AS is_in, list_contains(active, w - 7) AS was_in FROM followed)
SELECT shop_id, w AS week_start, count(*) FILTER (w = first_week) AS new_num,
       count(*) FILTER (is_in AND was_in) AS retained,
       count(*) FILTER (is_in AND NOT was_in AND w > first_week) AS revived,
       count(*) FILTER (was_in AND NOT is_in) AS lapsed
FROM states
GROUP BY shop_id, w
