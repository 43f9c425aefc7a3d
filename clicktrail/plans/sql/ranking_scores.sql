WITH u AS (SELECT DISTINCT ON (prediction_id) prediction_id, target_item, coalesce(recommended, []) AS rec
           FROM run_predictions),
r AS (SELECT prediction_id, list_position(rec[1:20], target_item) AS rank FROM u)
SELECT prediction_id, CASE WHEN rank IS NOT NULL THEN 1 ELSE 0 END AS hit,
  CASE WHEN rank IS NOT NULL THEN 1.0 / rank ELSE 0.0 END AS rr,
  CASE WHEN rank IS NOT NULL THEN 1.0 / log2(rank + 1) ELSE 0.0 END AS ndcg
FROM r
