WITH u AS (SELECT DISTINCT ON (prediction_id) prediction_id, recommended FROM run_predictions WHERE model_profile = 'gnn_last'),
v AS (SELECT item_id, CAST(vector AS DOUBLE[]) AS vec FROM item_embeddings WHERE vector IS NOT NULL),
s AS (SELECT u.prediction_id, v.vec FROM u JOIN v ON v.item_id = u.recommended[1]),
scored AS (SELECT s.prediction_id, v.item_id, list_inner_product(s.vec, v.vec) AS score FROM s, v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY score DESC, item_id) AS rank FROM scored)
SELECT prediction_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= 20
