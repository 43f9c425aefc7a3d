{windows},
feat AS (SELECT 'ref' AS side, session_id, count(*) AS session_length, count(DISTINCT item_id) AS unique_items,
           1 - count(DISTINCT item_id) / count(*) AS repeat_ratio, epoch(max(event_ts) - min(event_ts)) AS duration_seconds
         FROM ref GROUP BY session_id
         UNION ALL
         SELECT 'cur', session_id, count(*), count(DISTINCT item_id), 1 - count(DISTINCT item_id) / count(*),
           epoch(max(event_ts) - min(event_ts)) FROM cur GROUP BY session_id),
vals AS (SELECT side, feature, CAST(v AS DOUBLE) AS v
         FROM feat UNPIVOT (v FOR feature IN (session_length, unique_items, repeat_ratio, duration_seconds))
         WHERE isfinite(CAST(v AS DOUBLE))),
features AS (SELECT unnest(['session_length', 'unique_items', 'repeat_ratio', 'duration_seconds']) AS feature),
st AS (SELECT f.feature, count(v.v) FILTER (WHERE v.side = 'ref') AS n_ref, count(v.v) FILTER (WHERE v.side = 'cur') AS n_cur,
         min(v.v) FILTER (WHERE v.side = 'ref') AS ref_min, max(v.v) FILTER (WHERE v.side = 'ref') AS ref_max,
         coalesce(stddev_pop(v.v) FILTER (WHERE v.side = 'cur'), 0.0) AS cur_sd,
         list_sort(list_distinct(quantile_cont(v.v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])
                                 FILTER (WHERE v.side = 'ref'))) AS qs
       FROM features f LEFT JOIN vals v USING (feature) GROUP BY f.feature),
edges AS (SELECT feature, n_ref, n_cur,
            CASE WHEN n_ref = 0 OR n_cur = 0 THEN NULL
                 WHEN ref_min = ref_max THEN [ref_min - greatest(0.5, 0.01 * abs(ref_min), cur_sd),
                                              ref_min + greatest(0.5, 0.01 * abs(ref_min), cur_sd)]
                 WHEN len(qs) < 3 THEN NULL
                 ELSE qs[2:len(qs) - 1] END AS inner_edges
          FROM st),
binned AS (SELECT v.feature, v.side, len(list_filter(e.inner_edges, lambda x: x <= v.v)) AS bin, count(*) AS c
           FROM vals v JOIN edges e USING (feature) WHERE e.inner_edges IS NOT NULL GROUP BY ALL),
tot AS (SELECT feature, side, sum(c) AS t FROM binned GROUP BY ALL),
all_bins AS (SELECT feature, unnest(range(0, len(inner_edges) + 1)) AS bin FROM edges WHERE inner_edges IS NOT NULL),
shares AS (SELECT a.feature, a.bin,
             greatest(coalesce((SELECT b.c FROM binned b WHERE b.feature = a.feature AND b.bin = a.bin AND b.side = 'ref'), 0)
                      / (SELECT t FROM tot WHERE tot.feature = a.feature AND tot.side = 'ref'), 1e-6) AS r,
             greatest(coalesce((SELECT b.c FROM binned b WHERE b.feature = a.feature AND b.bin = a.bin AND b.side = 'cur'), 0)
                      / (SELECT t FROM tot WHERE tot.feature = a.feature AND tot.side = 'cur'), 1e-6) AS c
           FROM all_bins a),
psi AS (SELECT e.feature,
          CASE WHEN e.n_ref = 0 AND e.n_cur = 0 THEN 0.0 WHEN e.n_ref = 0 OR e.n_cur = 0 THEN 1.0
               WHEN e.inner_edges IS NULL THEN 0.0
               ELSE (SELECT sum((s.c - s.r) * ln(s.c / s.r)) FROM shares s WHERE s.feature = e.feature) END AS psi
        FROM edges e),
item_p AS (SELECT item_id, count(*) / sum(count(*)) OVER () AS p FROM ref GROUP BY item_id),
item_q AS (SELECT item_id, count(*) / sum(count(*)) OVER () AS q FROM cur GROUP BY item_id),
item_m AS (SELECT coalesce(p, 0) AS p, coalesce(q, 0) AS q FROM item_p FULL OUTER JOIN item_q USING (item_id)),
js AS (SELECT CASE WHEN (SELECT count(*) FROM ref) = 0 AND (SELECT count(*) FROM cur) = 0 THEN 0.0
                   WHEN (SELECT count(*) FROM ref) = 0 OR (SELECT count(*) FROM cur) = 0 THEN 1.0
                   ELSE (sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
                       + sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END)) / 2 END AS js FROM item_m),
top_a AS (SELECT item_id FROM ref GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 100),
top_b AS (SELECT item_id FROM cur GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 100),
overlap AS (SELECT CASE WHEN (SELECT count(*) FROM top_a) = 0 AND (SELECT count(*) FROM top_b) = 0 THEN 1.0
                        ELSE (SELECT count(*) FROM (SELECT item_id FROM top_a INTERSECT SELECT item_id FROM top_b))
                             / greatest(1, least(100, (SELECT count(*) FROM top_a), (SELECT count(*) FROM top_b))) END AS overlap),
coverage AS (SELECT CASE WHEN count(*) = 0 THEN 0.0
                         ELSE count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM vocab)) / count(*) END AS oov_ratio
             FROM cur),
checks AS (
  SELECT feature AS "check", 'psi' AS method, psi AS score,
    CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.10 THEN 'warning' ELSE 'ok' END AS status FROM psi
  UNION ALL SELECT 'item_popularity', 'js_divergence', js,
    CASE WHEN js >= 0.15 THEN 'critical' WHEN js >= 0.05 THEN 'warning' ELSE 'ok' END FROM js
  UNION ALL SELECT 'top_100_item_overlap', 'top_n_overlap', overlap,
    CASE WHEN overlap < 0.50 THEN 'critical' WHEN overlap <= 0.70 THEN 'warning' ELSE 'ok' END FROM overlap
  UNION ALL SELECT 'oov_ratio', 'reference_vocab_coverage', oov_ratio,
    CASE WHEN oov_ratio >= 0.20 THEN 'critical' WHEN oov_ratio >= 0.05 THEN 'warning' ELSE 'ok' END FROM coverage),
overall AS (SELECT 'overall' AS "check", 'worst_status' AS method,
              CAST(count(*) FILTER (WHERE status <> 'ok') AS DOUBLE) AS score,
              CASE WHEN bool_or(status = 'critical') THEN 'critical' WHEN bool_or(status = 'warning') THEN 'warning'
                   ELSE 'ok' END AS status FROM checks)
