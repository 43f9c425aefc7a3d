SELECT session_id, user_id, item_id, timeframe, eventdate, 'view' AS event_type FROM view_log
