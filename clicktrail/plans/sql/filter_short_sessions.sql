WITH {clean_log}
SELECT session_id, pos, item_id, event_ts, timeframe FROM clean
WHERE session_id IN (SELECT session_id FROM clean GROUP BY session_id HAVING count(*) >= 2)
