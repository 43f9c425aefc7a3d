WITH {clean_log},
t AS (SELECT session_id, item_id,
        lag(item_id) OVER (PARTITION BY session_id ORDER BY pos) AS prev,
        lead(item_id) OVER (PARTITION BY session_id ORDER BY pos) AS nxt FROM clean),
s AS (SELECT session_id, bool_or(coalesce(prev = item_id AND nxt = item_id, false)) AS has_run FROM t GROUP BY session_id)
SELECT count(*) AS sessions, count(*) FILTER (WHERE has_run) AS run_sessions,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE has_run) / count(*) END AS share
FROM s
