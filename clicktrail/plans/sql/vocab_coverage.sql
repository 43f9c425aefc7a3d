WITH {windows}
SELECT count(*) AS rows, count(DISTINCT session_id) AS sessions, count(DISTINCT item_id) AS items,
  count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM vocab)) AS oov_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM vocab)) / count(*) END AS oov_ratio
FROM cur
