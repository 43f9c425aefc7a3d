WITH {graph_log},
test_known AS (SELECT s.session_id, s.pos, v.idx, count(*) OVER (PARTITION BY s.session_id) AS n
               FROM split s JOIN vocab v USING (item_id) WHERE s.split = 'test'),
test_enc AS (SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY pos) AS pos, idx
             FROM test_known WHERE n >= 2),
steps AS (SELECT * FROM (SELECT lag(idx) OVER (PARTITION BY session_id ORDER BY pos) AS last, idx AS target, pos
                         FROM test_enc) WHERE pos >= 2),
pop AS (SELECT idx, n, row_number() OVER (ORDER BY n DESC, idx) AS pr FROM popularity),
cand AS (SELECT t.src, t.dst, row_number() OVER (PARTITION BY t.src ORDER BY t.n DESC, coalesce(p.n, 0) DESC, t.dst) AS r
         FROM transitions t LEFT JOIN pop p ON p.idx = t.dst),
ncand AS (SELECT src, count(*) AS c FROM cand GROUP BY src),
ranked AS (
  SELECT s.*, pt.pr AS pop_rank, c.r AS cand_rank, coalesce(nc.c, 0) AS n_cand,
    CASE WHEN c.r IS NULL AND pt.pr IS NOT NULL
         THEN coalesce(nc.c, 0) + pt.pr - (SELECT count(*) FROM cand c2 JOIN pop p2 ON p2.idx = c2.dst
                                         WHERE c2.src = s.last AND p2.pr < pt.pr) END AS fill_rank
  FROM steps s LEFT JOIN pop pt ON pt.idx = s.target
  LEFT JOIN cand c ON c.src = s.last AND c.dst = s.target
  LEFT JOIN ncand nc ON nc.src = s.last),
scored AS (
  SELECT CASE WHEN pop_rank <= 20 THEN pop_rank END AS p_rank,
    CASE WHEN cand_rank <= 20 THEN cand_rank WHEN cand_rank IS NULL AND n_cand < 20 AND fill_rank <= 20 THEN fill_rank END AS t_rank
  FROM ranked)
SELECT 'popular' AS model, count(*) AS n_examples,
  coalesce(avg(CASE WHEN p_rank IS NOT NULL THEN 1.0 ELSE 0.0 END), 0.0) AS hr_at_20,
  coalesce(avg(coalesce(1.0 / p_rank, 0.0)), 0.0) AS mrr_at_20 FROM scored
UNION ALL
SELECT 'transitions', count(*), coalesce(avg(CASE WHEN t_rank IS NOT NULL THEN 1.0 ELSE 0.0 END), 0.0),
  coalesce(avg(coalesce(1.0 / t_rank, 0.0)), 0.0) FROM scored
