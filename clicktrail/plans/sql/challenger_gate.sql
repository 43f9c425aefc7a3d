WITH u AS (SELECT DISTINCT ON (prediction_id) prediction_id, data_version, model_profile, split, target_item,
             coalesce(recommended, []) AS rec FROM run_predictions),
m AS (SELECT data_version, model_profile,
        avg(CASE WHEN list_position(rec[1:20], target_item) IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hr
      FROM u WHERE split = 'test' GROUP BY ALL),
c AS (SELECT (SELECT hr FROM m WHERE data_version = 'strict_min10' AND model_profile = 'gnn_full') AS candidate_hr,
             (SELECT hr FROM m WHERE data_version = 'base_min2' AND model_profile = 'gnn_attn') AS baseline_hr)
SELECT candidate_hr, baseline_hr,
  coalesce(candidate_hr >= 0.4 AND (baseline_hr IS NULL OR candidate_hr > baseline_hr), false) AS passed,
  CASE WHEN coalesce(candidate_hr, 0) < 0.4 THEN 'below_threshold'
       WHEN baseline_hr IS NOT NULL AND NOT candidate_hr > baseline_hr THEN 'not_better' ELSE 'ok' END AS reason
FROM c
