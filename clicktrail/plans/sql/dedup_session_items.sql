WITH {clean_log},
firsts AS (SELECT session_id, item_id, min(pos) AS pos FROM clean GROUP BY session_id, item_id)
SELECT c.session_id, CAST(row_number() OVER (PARTITION BY c.session_id ORDER BY c.pos) AS INTEGER) AS pos, c.item_id, c.event_ts
FROM clean c JOIN firsts f ON c.session_id = f.session_id AND c.pos = f.pos
