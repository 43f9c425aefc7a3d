WITH {clean_log},
l AS (SELECT session_id, count(*) AS length FROM clean GROUP BY session_id),
h AS (SELECT length, count(*) AS sessions FROM l GROUP BY length)
SELECT length, sessions, sessions / sum(sessions) OVER () AS share,
  sum(sessions) OVER (ORDER BY length) / sum(sessions) OVER () AS cum_share
FROM h
