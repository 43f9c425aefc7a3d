SELECT DISTINCT p.item_id AS id, c.category_id, p.product_name_tokens AS name,
  CASE WHEN p.pricelog2 IS NULL THEN NULL ELSE pow(2, p.pricelog2) - 1 END AS price
FROM products p JOIN product_categories c ON p.item_id = c.item_id
