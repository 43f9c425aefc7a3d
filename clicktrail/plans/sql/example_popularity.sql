WITH {graph_log}
SELECT idx, n, n / sum(n) OVER () AS share FROM popularity
