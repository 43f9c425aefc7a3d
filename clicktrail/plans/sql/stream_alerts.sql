WITH r AS (SELECT DISTINCT ON (log_id) * FROM serving_log WHERE endpoint IN ('/recommend', '/ready')),
m AS (SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', logged_at)) AS ws, * FROM r),
rec AS (SELECT ws, count(*) AS requests, coalesce(sum(input_items), 0) AS inp, coalesce(sum(oov_items), 0) AS oov,
          count(*) FILTER (WHERE status < 200 OR status >= 300) AS errors, count(latency_s) AS n
        FROM m WHERE endpoint = '/recommend' GROUP BY ws),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0]) AS le, unnest(range(1, 11)) AS bi),
cum AS (SELECT m.ws, b.bi, b.le, count(*) FILTER (WHERE m.latency_s <= b.le) AS c
        FROM m, b WHERE m.endpoint = '/recommend' GROUP BY ALL),
pick AS (SELECT rec.ws, 0.95 * rec.n AS rank,
           (SELECT min(bi) FROM cum WHERE cum.ws = rec.ws AND cum.c >= 0.95 * rec.n) AS bi FROM rec WHERE rec.n > 0),
p95 AS (SELECT pick.ws,
          CASE WHEN pick.bi IS NULL THEN 5.0
               ELSE coalesce(lo.le, 0.0) + (hi.le - coalesce(lo.le, 0.0)) * (pick.rank - coalesce(lo.c, 0)) / (hi.c - coalesce(lo.c, 0))
          END AS p95
        FROM pick LEFT JOIN cum hi ON hi.ws = pick.ws AND hi.bi = pick.bi
        LEFT JOIN cum lo ON lo.ws = pick.ws AND lo.bi = pick.bi - 1),
breaches AS (
  SELECT 'high_oov' AS rule, ws, oov / greatest(inp, 1e-9) > 0.2 AS breach FROM rec
  UNION ALL SELECT 'high_errors', ws, errors / greatest(requests, 1e-9) > 0.05 FROM rec
  UNION ALL SELECT 'slow', rec.ws, coalesce(p95.p95 > 1.0, false) FROM rec LEFT JOIN p95 USING (ws)
  UNION ALL SELECT 'model_not_ready', ws, bool_or(NOT model_ready) FROM m WHERE endpoint = '/ready' GROUP BY ws),
hits AS (SELECT DISTINCT rule, CAST(epoch(ws) // 60 AS BIGINT) AS mi FROM breaches WHERE breach),
runs AS (SELECT rule, min(mi) AS first_m, max(mi) AS last_m
         FROM (SELECT *, mi - row_number() OVER (PARTITION BY rule ORDER BY mi) AS grp FROM hits) GROUP BY rule, grp),
dur AS (SELECT * FROM (VALUES ('high_oov', 5), ('high_errors', 5), ('slow', 5), ('model_not_ready', 1)) AS t(rule, d))
SELECT runs.rule, make_timestamp(first_m * 60 * 1000000) AS breach_start,
  make_timestamp((first_m + dur.d) * 60 * 1000000) AS fired_at, make_timestamp((last_m + 1) * 60 * 1000000) AS breach_end
FROM runs JOIN dur USING (rule) WHERE last_m - first_m + 1 >= dur.d
