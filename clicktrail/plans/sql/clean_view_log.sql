WITH {clean_log}
SELECT session_id, pos, item_id, event_ts, timeframe, user_id FROM clean
