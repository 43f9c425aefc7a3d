WITH {clean_log},
c AS (SELECT CASE WHEN user_id IS NULL THEN 'anonymous' ELSE 'known' END AS cohort, session_id FROM clean),
s AS (SELECT cohort, session_id, count(*) AS len FROM c GROUP BY cohort, session_id)
SELECT cohort, sum(len) AS rows, sum(len) / (SELECT count(*) FROM clean) AS share,
  avg(len) AS mean_length, min(len) AS min_length, max(len) AS max_length
FROM s GROUP BY cohort
