WITH {clean_log}
SELECT CAST(event_ts AS DATE) AS day, item_id, count(*) AS views,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(event_ts AS DATE)) AS share
FROM clean GROUP BY 1, 2
