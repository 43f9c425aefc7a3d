WITH {clean_log}
SELECT item_id, count(*) AS views FROM clean
WHERE item_id NOT IN (SELECT item_id FROM products)
GROUP BY item_id
