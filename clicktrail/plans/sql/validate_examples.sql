WITH {graph_log},
checks AS (SELECT
    count(*) FILTER (WHERE len(edge_index) <> 2 OR len(edge_index[1]) <> len(edge_index[2])) AS edge_rows,
    count(*) FILTER (WHERE len(list_filter(alias_inputs, lambda a: a < 0 OR a >= len(x))) > 0) AS alias_range,
    count(*) FILTER (WHERE item_seq_len <> len(alias_inputs)) AS length_alias,
    count(*) FILTER (WHERE pos_items < 1 OR pos_items > (SELECT count(*) FROM vocab)) AS label_range
  FROM graphs)
SELECT rule, violations, violations = 0 AS valid FROM checks
UNPIVOT (violations FOR rule IN (edge_rows, alias_range, length_alias, label_range))
