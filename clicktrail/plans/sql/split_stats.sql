WITH {split_log},
eval_known AS (SELECT *, count(*) OVER (PARTITION BY session_id) AS n
               FROM split WHERE split IN ('validation', 'test') AND item_id IN (SELECT item_id FROM vocab)),
final AS (SELECT session_id, item_id, split FROM train
          UNION ALL SELECT session_id, item_id, split FROM eval_known WHERE n >= 2),
lens AS (SELECT split, session_id, count(*) AS len FROM final GROUP BY split, session_id),
per AS (SELECT split, sum(len) AS rows, count(*) AS sessions, sum(len - 1) AS examples, avg(len) AS mean_length,
          min(len) AS min_length, max(len) AS max_length, CAST(trunc(quantile_cont(len, 0.5)) AS BIGINT) AS median_length
        FROM lens GROUP BY split),
items AS (SELECT split, count(DISTINCT item_id) AS items FROM final GROUP BY split),
names AS (SELECT unnest(['train', 'validation', 'test']) AS split)
SELECT names.split, coalesce(rows, 0) AS rows, coalesce(sessions, 0) AS sessions, coalesce(items, 0) AS items,
  coalesce(examples, 0) AS examples, coalesce(mean_length, 0.0) AS mean_length, coalesce(min_length, 0) AS min_length,
  coalesce(max_length, 0) AS max_length, coalesce(median_length, 0) AS median_length,
  (SELECT count(*) FROM vocab) AS vocab_size
FROM names LEFT JOIN per USING (split) LEFT JOIN items USING (split)
