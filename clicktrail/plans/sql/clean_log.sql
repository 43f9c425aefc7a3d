clean0 AS (
  SELECT session_id, user_id, timeframe,
    CASE WHEN regexp_full_match(trim(item_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(item_id) AS BIGINT)
         WHEN isfinite(TRY_CAST(trim(item_id) AS DOUBLE)) AND abs(TRY_CAST(trim(item_id) AS DOUBLE)) < 9.2e18
           THEN CAST(trunc(TRY_CAST(trim(item_id) AS DOUBLE)) AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(eventdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(eventdate, '%Y-%m-%d')
         WHEN regexp_full_match(eventdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(eventdate, '%Y-%m-%d %H:%M:%S') END AS event_ts
  FROM view_log),
clean AS (
  SELECT session_id,
    CAST(row_number() OVER (PARTITION BY session_id ORDER BY event_ts, timeframe, item_id, user_id NULLS FIRST) AS INTEGER) AS pos,
    item_id, event_ts, timeframe, user_id
  FROM clean0
  WHERE session_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL AND timeframe IS NOT NULL)
