WITH {clean_log},
c AS (SELECT item_id, count(*) AS n FROM clean GROUP BY item_id),
r AS (SELECT item_id, n, row_number() OVER (ORDER BY n DESC, item_id) - 1 AS i,
        sum(n) OVER (ORDER BY n DESC, item_id ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS cum,
        count(*) OVER () AS items FROM c)
SELECT max(items) AS items, max(CASE WHEN i = floor(0.2 * items) THEN cum END) AS top20_share,
  100.0 * count(*) FILTER (WHERE cum <= 0.8) / max(items) AS items_pct_80
FROM r
