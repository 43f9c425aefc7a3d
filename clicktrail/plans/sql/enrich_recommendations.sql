WITH u AS (SELECT DISTINCT ON (prediction_id) prediction_id, recommended FROM run_predictions),
e AS (SELECT prediction_id, CAST(generate_subscripts(recommended, 1) AS INTEGER) AS rank, unnest(recommended) AS item_id
      FROM u WHERE recommended IS NOT NULL),
cat AS (SELECT p.item_id, min(c.category_id) AS category_id, any_value(p.product_name_tokens) AS name,
          any_value(CASE WHEN p.pricelog2 IS NULL THEN NULL ELSE pow(2, p.pricelog2) - 1 END) AS price
        FROM products p JOIN product_categories c ON p.item_id = c.item_id GROUP BY p.item_id)
SELECT e.prediction_id, e.rank, e.item_id,
  CASE WHEN cat.item_id IS NULL THEN 0 ELSE cat.category_id END AS category_id,
  CASE WHEN cat.item_id IS NULL THEN 'Product ' || CAST(e.item_id AS VARCHAR) ELSE cat.name END AS name,
  CASE WHEN cat.item_id IS NULL THEN 0.0 ELSE cat.price END AS price
FROM e LEFT JOIN cat ON e.item_id = cat.item_id
