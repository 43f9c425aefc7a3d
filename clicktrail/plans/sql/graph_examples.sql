WITH {graph_log}
SELECT session_id, item_seq_len, x, alias_inputs, edge_index, pos_items FROM train_graphs
