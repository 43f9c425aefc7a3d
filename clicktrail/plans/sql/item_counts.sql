WITH {clean_log}
SELECT item_id, count(*) AS n FROM clean GROUP BY item_id
