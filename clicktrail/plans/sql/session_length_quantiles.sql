WITH {clean_log},
l AS (SELECT session_id, count(*) AS length FROM clean GROUP BY session_id),
q AS (SELECT quantile_cont(length, [0.25, 0.5, 0.75, 0.9, 0.95]) AS v FROM l)
SELECT unnest([0.25, 0.5, 0.75, 0.9, 0.95]) AS p, unnest(v) AS length FROM q
