WITH {clean_log},
t AS (SELECT session_id, pos, item_id, timeframe,
        lag(item_id) OVER w AS prev_item, lead(item_id) OVER w AS next_item,
        lag(timeframe) OVER w AS prev_tf, lead(timeframe) OVER w AS next_tf
      FROM clean WINDOW w AS (PARTITION BY session_id ORDER BY pos))
SELECT session_id, pos, item_id, timeframe - prev_tf AS gap_before_ms, next_tf - timeframe AS gap_after_ms,
  CASE WHEN timeframe - prev_tf < 60000 AND next_tf - timeframe < 60000 THEN 'reload' ELSE 'revisit' END AS kind
FROM t WHERE prev_item = item_id AND next_item = item_id
