WITH {clean_log}
SELECT count(*) AS rows, count(DISTINCT session_id) AS sessions, count(DISTINCT item_id) AS items,
  1 - count(*) / (CAST(count(DISTINCT session_id) AS DOUBLE) * count(DISTINCT item_id)) AS sparsity
FROM clean
