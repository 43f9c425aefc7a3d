WITH {preprocessed},
bounds AS (SELECT max(event_ts) - INTERVAL 7 DAY AS t, max(event_ts) - INTERVAL 14 DAY AS v FROM pre)
SELECT session_id, pos, item_id, event_ts,
  CASE WHEN event_ts < bounds.v THEN 'train' WHEN event_ts < bounds.t THEN 'validation' ELSE 'test' END AS split
FROM pre, bounds
