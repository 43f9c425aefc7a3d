WITH {graph_log}
SELECT src, dst, n, sum(n) OVER (PARTITION BY src) AS out_total FROM transitions
