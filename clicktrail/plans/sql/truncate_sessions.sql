WITH {clean_log},
t AS (SELECT *, count(*) OVER (PARTITION BY session_id) AS len FROM clean)
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY pos) AS INTEGER) AS pos, item_id, event_ts
FROM t WHERE pos > len - 4
