{preprocessed},
bounds AS (SELECT max(event_ts) - INTERVAL 7 DAY AS t, max(event_ts) - INTERVAL 14 DAY AS v FROM pre),
ends AS (SELECT session_id, max(event_ts) AS e FROM pre GROUP BY session_id),
split0 AS (SELECT p.session_id, p.pos, p.item_id, p.event_ts,
             CASE WHEN ends.e > bounds.t THEN 'test' WHEN ends.e = bounds.t THEN NULL
                  WHEN ends.e >= bounds.v THEN 'validation' ELSE 'train' END AS split
           FROM pre p JOIN ends USING (session_id), bounds),
split AS (SELECT * FROM split0 WHERE split IS NOT NULL),
train AS (SELECT * FROM split WHERE split = 'train'),
firsts AS (SELECT item_id, session_id, pos, row_number() OVER (PARTITION BY item_id ORDER BY session_id, pos) AS k FROM train),
vocab AS (SELECT item_id, row_number() OVER (ORDER BY session_id, pos, item_id) AS idx FROM firsts WHERE k = 1)
