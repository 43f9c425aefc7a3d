WITH {clean_log},
per AS (SELECT session_id, item_id, min(pos) AS first_pos, count(*) AS visits FROM clean GROUP BY session_id, item_id)
SELECT session_id, item_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY first_pos) - 1 AS INTEGER) AS node, visits
FROM per
