WITH {clean_log},
b AS (SELECT max(event_ts) - INTERVAL 14 DAY AS w FROM clean),
per AS (SELECT item_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts FROM clean GROUP BY item_id)
SELECT count(*) FILTER (WHERE last_ts >= b.w) AS recent_items,
  count(*) FILTER (WHERE last_ts >= b.w AND first_ts >= b.w) AS new_items,
  CASE WHEN count(*) FILTER (WHERE last_ts >= b.w) = 0 THEN 0.0
       ELSE count(*) FILTER (WHERE last_ts >= b.w AND first_ts >= b.w) / count(*) FILTER (WHERE last_ts >= b.w) END AS ratio
FROM per, b
