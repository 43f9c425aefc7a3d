WITH {preprocessed},
bounds AS (SELECT max(event_ts) - INTERVAL 7 DAY AS t, max(event_ts) - INTERVAL 14 DAY AS v FROM pre),
ends AS (SELECT session_id, max(event_ts) AS e FROM pre GROUP BY session_id)
SELECT p.session_id, p.pos, p.item_id, p.event_ts,
  CASE WHEN ends.e < bounds.v THEN 'train' WHEN ends.e < bounds.t THEN 'validation' ELSE 'test' END AS split
FROM pre p JOIN ends USING (session_id), bounds
