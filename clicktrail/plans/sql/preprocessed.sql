{clean_log},
p1 AS (SELECT *, count(*) OVER (PARTITION BY session_id) AS len1 FROM clean),
p2 AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY pos DESC) AS back1 FROM p1 WHERE len1 >= 2),
p3 AS (SELECT * FROM p2 WHERE back1 <= 20),
frequent AS (SELECT item_id FROM p3 GROUP BY item_id HAVING count(*) >= 5),
p4 AS (SELECT *, count(*) OVER (PARTITION BY session_id) AS len2 FROM p3 WHERE item_id IN (SELECT item_id FROM frequent)),
p5 AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY pos DESC) AS back2 FROM p4 WHERE len2 >= 2),
pre AS (SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY pos) AS INTEGER) AS pos,
          item_id, event_ts, timeframe FROM p5 WHERE back2 <= 20)
