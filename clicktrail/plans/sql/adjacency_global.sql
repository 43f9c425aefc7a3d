WITH {graph_log},
totals AS (SELECT src, dst, n / sum(n) OVER (PARTITION BY src) AS share FROM transitions),
edges AS (SELECT session_id, item_seq_len, edge_index[1][j] AS u, edge_index[2][j] AS v,
            x[edge_index[1][j] + 1] AS a, x[edge_index[2][j] + 1] AS b
          FROM (SELECT *, unnest(range(1, len(edge_index[1]) + 1)) AS j FROM train_graphs)),
w AS (SELECT e.session_id, e.item_seq_len, e.u, e.v, sum(coalesce(t.share, 0.0)) AS w
      FROM edges e LEFT JOIN totals t ON t.src = e.a AND t.dst = e.b GROUP BY ALL),
o AS (SELECT *, sum(w) OVER (PARTITION BY session_id, item_seq_len, u) AS out_sum,
        sum(w) OVER (PARTITION BY session_id, item_seq_len, v) AS in_sum FROM w)
SELECT session_id, item_seq_len, 'out' AS block, CAST(u AS INTEGER) AS row, CAST(v AS INTEGER) AS col, w / out_sum AS weight
FROM o WHERE out_sum > 0 AND w > 0
UNION ALL SELECT session_id, item_seq_len, 'in', CAST(v AS INTEGER), CAST(u AS INTEGER), w / in_sum
FROM o WHERE in_sum > 0 AND w > 0
