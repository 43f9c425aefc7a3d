WITH r AS (SELECT DISTINCT ON (log_id) * FROM serving_log WHERE endpoint = '/recommend'),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', logged_at)) AS window_start, latency_s FROM r),
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0]) AS le, unnest(range(1, 11)) AS bi),
cum AS (SELECT w.window_start, b.bi, b.le, count(*) FILTER (WHERE w.latency_s <= b.le) AS c FROM w, b GROUP BY ALL),
tot AS (SELECT window_start, count(latency_s) AS n FROM w GROUP BY window_start),
ps AS (SELECT unnest([0.5, 0.95]) AS p),
pick AS (SELECT t.window_start, ps.p, ps.p * t.n AS rank,
           (SELECT min(bi) FROM cum WHERE cum.window_start = t.window_start AND cum.c >= ps.p * t.n) AS bi
         FROM tot t, ps WHERE t.n > 0)
SELECT pick.window_start, pick.p,
  CASE WHEN pick.bi IS NULL THEN 5.0
       ELSE coalesce(lo.le, 0.0) + (hi.le - coalesce(lo.le, 0.0)) * (pick.rank - coalesce(lo.c, 0)) / (hi.c - coalesce(lo.c, 0))
  END AS latency_s
FROM pick LEFT JOIN cum hi ON hi.window_start = pick.window_start AND hi.bi = pick.bi
LEFT JOIN cum lo ON lo.window_start = pick.window_start AND lo.bi = pick.bi - 1
