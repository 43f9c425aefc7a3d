WITH {graph_log}
SELECT split, session_id, item_seq_len, inputs AS context_items, pos_items AS target_item,
  inputs[len(inputs)] AS last_item_id, CAST(len(inputs) AS INTEGER) AS context_length
FROM graphs WHERE len(inputs) > 0
