WITH {split_log},
{valid_requests}
SELECT r.request_id, CAST(count(*) AS INTEGER) AS length, CAST(count(vo.idx) AS INTEGER) AS known,
  CAST(count(*) - count(vo.idx) AS INTEGER) AS unknown, (count(*) - count(vo.idx)) / count(*) AS oov_ratio,
  (SELECT count(*) FROM vocab) AS catalog_size
FROM req_items r LEFT JOIN vocab vo USING (item_id) GROUP BY r.request_id
