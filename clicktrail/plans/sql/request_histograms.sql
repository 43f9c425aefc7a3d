WITH r AS (SELECT DISTINCT ON (log_id) * FROM serving_log WHERE endpoint = '/recommend'),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', logged_at)) AS window_start, * FROM r),
b AS (SELECT 'latency_s' AS metric, unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 'inf'::DOUBLE]) AS le
      UNION ALL SELECT 'input_items', unnest([1, 2, 3, 5, 10, 20, 50, 100, 'inf'::DOUBLE])
      UNION ALL SELECT 'top_k', unnest([1, 5, 10, 20, 50, 100, 'inf'::DOUBLE])),
v AS (SELECT window_start, 'latency_s' AS metric, latency_s AS value FROM w
      UNION ALL SELECT window_start, 'input_items', input_items FROM w
      UNION ALL SELECT window_start, 'top_k', top_k FROM w)
SELECT ws.window_start, b.metric, b.le,
  (SELECT count(*) FROM v WHERE v.window_start = ws.window_start AND v.metric = b.metric AND v.value <= b.le) AS count
FROM (SELECT DISTINCT window_start FROM w) ws, b
