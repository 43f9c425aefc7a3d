WITH {windows},
a AS (SELECT item_id FROM ref GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 100),
b AS (SELECT item_id FROM cur GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 100),
common AS (SELECT count(*) AS n FROM (SELECT item_id FROM a INTERSECT SELECT item_id FROM b))
SELECT CASE WHEN (SELECT count(*) FROM a) = 0 AND (SELECT count(*) FROM b) = 0 THEN 1.0
            ELSE common.n / greatest(1, least(100, (SELECT count(*) FROM a), (SELECT count(*) FROM b))) END AS overlap,
  common.n AS common
FROM common
