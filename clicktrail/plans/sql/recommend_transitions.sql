WITH {graph_log},
{valid_requests},
pop AS (SELECT idx, n, row_number() OVER (ORDER BY n DESC, idx) AS pr FROM popularity),
cand AS (SELECT t.src, t.dst AS idx, row_number() OVER (PARTITION BY t.src ORDER BY t.n DESC, coalesce(p.n, 0) DESC, t.dst) AS r
         FROM transitions t LEFT JOIN pop p ON p.idx = t.dst),
req AS (SELECT v.request_id, v.top_k, CASE WHEN len(e.encoded) > 0 THEN e.encoded[len(e.encoded)] END AS last
        FROM valid v JOIN encoded e USING (request_id)),
from_cand AS (SELECT q.request_id, q.top_k, c.idx, c.r AS rank FROM req q JOIN cand c ON c.src = q.last),
n_cand AS (SELECT request_id, count(*) AS c FROM from_cand GROUP BY request_id),
fill AS (SELECT q.request_id, q.top_k, p.idx,
           coalesce(nc.c, 0) + row_number() OVER (PARTITION BY q.request_id ORDER BY p.pr) AS rank
         FROM req q JOIN pop p ON p.pr <= q.top_k + 100 LEFT JOIN n_cand nc USING (request_id)
         WHERE p.idx NOT IN (SELECT c.idx FROM cand c WHERE c.src IS NOT DISTINCT FROM q.last)),
listed AS (SELECT * FROM from_cand UNION ALL SELECT * FROM fill)
SELECT l.request_id, CAST(l.rank AS INTEGER) AS rank, vo.item_id
FROM listed l JOIN vocab vo USING (idx) WHERE l.rank <= l.top_k
