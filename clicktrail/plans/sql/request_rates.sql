WITH r AS (SELECT DISTINCT ON (log_id) * FROM serving_log WHERE endpoint = '/recommend'),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', logged_at)) AS window_start, * FROM r)
SELECT window_start, count(*) AS requests, count(*) / 300.0 AS rps,
  coalesce(sum(input_items), 0) / 300.0 AS items_per_s, coalesce(sum(oov_items), 0) / 300.0 AS oov_per_s,
  coalesce(sum(oov_items), 0) / greatest(coalesce(sum(input_items), 0), 1e-9) AS oov_ratio,
  count(*) FILTER (WHERE status < 200 OR status >= 300) / greatest(count(*), 1e-9) AS error_ratio
FROM w GROUP BY window_start
