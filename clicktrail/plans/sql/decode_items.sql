WITH {split_log},
ids AS (SELECT unnest(range(0, (SELECT count(*) FROM vocab) + 6)) AS idx)
SELECT ids.idx, vocab.item_id FROM ids JOIN vocab USING (idx)
