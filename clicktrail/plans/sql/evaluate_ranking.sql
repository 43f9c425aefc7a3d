WITH u AS (SELECT DISTINCT ON (prediction_id) prediction_id, data_version, model_profile, split, target_item,
             coalesce(recommended, []) AS rec FROM run_predictions),
r AS (SELECT *, list_position(rec[1:20], target_item) AS rank FROM u)
SELECT data_version, model_profile, split, count(*) AS examples,
  avg(CASE WHEN rank IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hr,
  avg(CASE WHEN rank IS NOT NULL THEN 1.0 / rank ELSE 0.0 END) AS mrr,
  avg(CASE WHEN rank IS NOT NULL THEN 1.0 / log2(rank + 1) ELSE 0.0 END) AS ndcg
FROM r GROUP BY data_version, model_profile, split
