WITH n AS (SELECT count(*) AS rows FROM view_log)
SELECT 'session_id' AS "column", 'bigint' AS type, count(*) FILTER (WHERE session_id IS NULL) AS null_count,
  100.0 * count(*) FILTER (WHERE session_id IS NULL) / any_value(n.rows) AS null_pct,
  count(DISTINCT session_id) AS distinct, skewness(session_id) AS skewness FROM view_log, n
UNION ALL SELECT 'user_id', 'bigint', count(*) FILTER (WHERE user_id IS NULL),
  100.0 * count(*) FILTER (WHERE user_id IS NULL) / any_value(n.rows), count(DISTINCT user_id), skewness(user_id) FROM view_log, n
UNION ALL SELECT 'item_id', 'string', count(*) FILTER (WHERE item_id IS NULL),
  100.0 * count(*) FILTER (WHERE item_id IS NULL) / any_value(n.rows), count(DISTINCT item_id), NULL FROM view_log, n
UNION ALL SELECT 'timeframe', 'bigint', count(*) FILTER (WHERE timeframe IS NULL),
  100.0 * count(*) FILTER (WHERE timeframe IS NULL) / any_value(n.rows), count(DISTINCT timeframe), skewness(timeframe) FROM view_log, n
UNION ALL SELECT 'eventdate', 'string', count(*) FILTER (WHERE eventdate IS NULL),
  100.0 * count(*) FILTER (WHERE eventdate IS NULL) / any_value(n.rows), count(DISTINCT eventdate), NULL FROM view_log, n
