WITH u AS (SELECT DISTINCT ON (prediction_id) prediction_id, data_version, model_profile, split, target_item,
             coalesce(recommended, []) AS rec FROM run_predictions),
r AS (SELECT *, list_position(rec[1:20], target_item) AS rank FROM u WHERE split = 'validation'),
m AS (SELECT data_version, model_profile, avg(CASE WHEN rank IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hr,
        avg(CASE WHEN rank IS NOT NULL THEN 1.0 / rank ELSE 0.0 END) AS mrr
      FROM r GROUP BY data_version, model_profile)
SELECT data_version, model_profile, hr, mrr,
  CAST(row_number() OVER (ORDER BY hr DESC, mrr DESC, data_version DESC, model_profile DESC) AS INTEGER) AS place,
  row_number() OVER (ORDER BY hr DESC, mrr DESC, data_version DESC, model_profile DESC) = 1 AS winner
FROM m
