WITH {clean_log},
c AS (SELECT item_id, count(*) AS n FROM clean GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
FROM c ORDER BY n DESC, item_id LIMIT 100
