WITH u AS (SELECT DISTINCT ON (prediction_id) prediction_id, target_item, recommended FROM run_predictions),
v AS (SELECT item_id, CAST(vector AS DOUBLE[]) AS vec FROM item_embeddings WHERE vector IS NOT NULL)
SELECT u.prediction_id, u.target_item, coalesce(list_inner_product(sv.vec, tv.vec), 0.0) AS score
FROM u LEFT JOIN v sv ON sv.item_id = u.recommended[1] LEFT JOIN v tv ON tv.item_id = u.target_item
