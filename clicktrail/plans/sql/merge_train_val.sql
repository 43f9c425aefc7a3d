WITH {graph_log}
SELECT CASE WHEN split = 'test' THEN 'test' ELSE 'train' END AS split, session_id, item_seq_len, x, pos_items FROM graphs
