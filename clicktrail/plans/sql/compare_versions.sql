WITH {drift_checks},
u AS (SELECT DISTINCT ON (prediction_id) prediction_id, data_version, model_profile, split, target_item,
        coalesce(recommended, []) AS rec FROM run_predictions),
r AS (SELECT *, list_position(rec[1:20], target_item) AS rank FROM u),
m AS (SELECT data_version, model_profile, split, avg(CASE WHEN rank IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hr,
        avg(CASE WHEN rank IS NOT NULL THEN 1.0 / rank ELSE 0.0 END) AS mrr FROM r GROUP BY ALL)
SELECT data_version, model_profile,
  max(hr) FILTER (WHERE split = 'validation') AS val_hr, max(mrr) FILTER (WHERE split = 'validation') AS val_mrr,
  max(hr) FILTER (WHERE split = 'test') AS test_hr, max(mrr) FILTER (WHERE split = 'test') AS test_mrr,
  (SELECT status FROM overall) AS drift_status
FROM m GROUP BY data_version, model_profile
