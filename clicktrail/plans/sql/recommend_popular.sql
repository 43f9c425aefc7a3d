WITH {graph_log},
{valid_requests},
pop AS (SELECT idx, n / sum(n) OVER () AS share, row_number() OVER (ORDER BY n DESC, idx) AS pr FROM popularity)
SELECT v.request_id, CAST(p.pr AS INTEGER) AS rank, vo.item_id, p.share AS score
FROM valid v JOIN pop p ON p.pr <= v.top_k JOIN vocab vo ON vo.idx = p.idx
