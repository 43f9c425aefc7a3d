WITH {clean_log},
e AS (SELECT session_id, item_id AS src, lead(item_id) OVER (PARTITION BY session_id ORDER BY pos) AS dst FROM clean)
SELECT session_id, src, dst, count(*) AS n, src = dst AS self_loop FROM e WHERE dst IS NOT NULL GROUP BY session_id, src, dst
