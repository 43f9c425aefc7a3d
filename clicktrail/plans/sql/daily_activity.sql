WITH {clean_log}
SELECT CAST(event_ts AS DATE) AS day, count(*) AS events FROM clean GROUP BY 1
