WITH {split_log}
SELECT item_id, idx FROM vocab
