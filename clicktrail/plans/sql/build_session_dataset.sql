WITH {graph_log}
SELECT 'default' AS data_version, split, session_id, item_seq_len, x, alias_inputs, edge_index, pos_items FROM graphs
