SELECT session_id, user_id, item_id, coalesce(timeframe, epoch_ms(received_at)) AS timeframe,
  coalesce(try_strptime(eventdate, '%Y-%m-%dT%H:%M:%S.%fZ'), timezone('UTC', received_at)) AS event_ts,
  timezone('UTC', received_at) AS received_at
FROM view_events
