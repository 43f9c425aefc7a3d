WITH v AS (SELECT DISTINCT session_id, user_id, item_id, timeframe, eventdate, received_at FROM view_events WHERE item_id IS NOT NULL),
t AS (SELECT session_id, item_id,
        coalesce(try_strptime(eventdate, '%Y-%m-%dT%H:%M:%S.%fZ'), timezone('UTC', received_at)) AS ts FROM v),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM t WINDOW w AS (PARTITION BY session_id ORDER BY ts, item_id)),
n AS (SELECT *, sum(new) OVER (PARTITION BY session_id ORDER BY ts, item_id ROWS UNBOUNDED PRECEDING) AS sno FROM g)
SELECT session_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
  list(item_id ORDER BY ts, item_id) AS items
FROM n GROUP BY session_id, sno
