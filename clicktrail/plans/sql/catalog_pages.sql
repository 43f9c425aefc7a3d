WITH v AS (SELECT p.item_id AS id, min(c.category_id) AS category_id
           FROM products p JOIN product_categories c ON p.item_id = c.item_id GROUP BY p.item_id),
r AS (SELECT id, category_id, row_number() OVER (ORDER BY id) - 1 AS rk, count(*) OVER () AS n FROM v)
SELECT id, category_id, CAST(rk // 20 + 1 AS INTEGER) AS page, CAST(ceil(n / 20.0) AS INTEGER) AS total_pages,
  CAST(CASE WHEN rk // 20 + 1 < ceil(n / 20.0) THEN rk // 20 + 2 END AS INTEGER) AS next_page
FROM r
