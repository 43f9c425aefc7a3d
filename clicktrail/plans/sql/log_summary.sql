WITH d AS (SELECT CASE WHEN regexp_matches(eventdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(substr(eventdate, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM view_log)
SELECT (SELECT count(*) FROM view_log) AS rows, (SELECT count(DISTINCT session_id) FROM view_log) AS sessions,
  (SELECT count(DISTINCT item_id) FROM view_log) AS items, (SELECT count(*) FROM view_log) AS views,
  (SELECT min(day) FROM d) AS first_date, (SELECT max(day) FROM d) AS last_date
