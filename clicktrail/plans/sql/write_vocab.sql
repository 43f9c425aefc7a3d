WITH {split_log}
SELECT item_id, idx, (SELECT count(*) FROM vocab) AS size, 1 AS start_id FROM vocab
