WITH {split_log},
seq AS (SELECT session_id, list(item_id ORDER BY pos) AS items, list(event_ts ORDER BY pos) AS times
        FROM train GROUP BY session_id),
ex AS (SELECT session_id, items, times, unnest(range(1, len(items))) AS i FROM seq)
SELECT session_id, CAST(i AS INTEGER) AS seq_len, items[1:i] AS input_items, items[i + 1] AS target_item,
  times[i + 1] AS target_ts
FROM ex
