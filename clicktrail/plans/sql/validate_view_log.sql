WITH l AS (SELECT session_id, count(*) AS len FROM view_log GROUP BY session_id),
c AS (
  SELECT 'null_session_id' AS "check", (SELECT count(*) FROM view_log WHERE session_id IS NULL) AS violations
  UNION ALL SELECT 'null_item_id', (SELECT count(*) FROM view_log WHERE item_id IS NULL)
  UNION ALL SELECT 'null_eventdate', (SELECT count(*) FROM view_log WHERE eventdate IS NULL)
  UNION ALL SELECT 'short_sessions', (SELECT count(*) FROM l WHERE len < 2)
  UNION ALL SELECT 'long_sessions', (SELECT count(*) FROM l WHERE len > 20))
SELECT "check", violations, violations = 0 AS valid FROM c
UNION ALL SELECT 'all_checks', sum(violations), sum(violations) = 0 FROM c
