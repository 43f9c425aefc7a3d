WITH {split_log}
SELECT session_id, count(*) AS session_length, count(DISTINCT item_id) AS unique_items,
  1 - count(DISTINCT item_id) / count(*) AS repeat_ratio,
  epoch(max(event_ts) - min(event_ts)) AS duration_seconds, CAST(hour(min(event_ts)) AS INTEGER) AS first_event_hour,
  count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM vocab)) AS oov_count,
  count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM vocab)) / count(*) AS oov_ratio
FROM clean GROUP BY session_id
