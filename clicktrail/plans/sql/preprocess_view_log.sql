WITH {preprocessed}
SELECT session_id, pos, item_id, event_ts, timeframe FROM pre
