WITH {windows},
p AS (SELECT item_id, count(*) / sum(count(*)) OVER () AS p FROM ref GROUP BY item_id),
q AS (SELECT item_id, count(*) / sum(count(*)) OVER () AS q FROM cur GROUP BY item_id),
m AS (SELECT coalesce(p.p, 0) AS p, coalesce(q.q, 0) AS q FROM p FULL OUTER JOIN q USING (item_id))
SELECT CASE WHEN (SELECT count(*) FROM ref) = 0 AND (SELECT count(*) FROM cur) = 0 THEN 0.0
            WHEN (SELECT count(*) FROM ref) = 0 OR (SELECT count(*) FROM cur) = 0 THEN 1.0
            ELSE (sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
                + sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END)) / 2 END AS js
FROM m
