WITH {graph_log},
edges AS (SELECT session_id, item_seq_len, edge_index[1][j] AS u, edge_index[2][j] AS v
          FROM (SELECT *, unnest(range(1, len(edge_index[1]) + 1)) AS j FROM train_graphs)),
c AS (SELECT session_id, item_seq_len, u, v, count(*) AS c FROM edges GROUP BY ALL)
SELECT session_id, item_seq_len, 'out' AS block, CAST(u AS INTEGER) AS row, CAST(v AS INTEGER) AS col,
  c / sum(c) OVER (PARTITION BY session_id, item_seq_len, u) AS weight FROM c
UNION ALL
SELECT session_id, item_seq_len, 'in', CAST(v AS INTEGER), CAST(u AS INTEGER),
  c / sum(c) OVER (PARTITION BY session_id, item_seq_len, v) FROM c
