WITH {split_log}
SELECT session_id, pos, item_id, event_ts, split FROM split
