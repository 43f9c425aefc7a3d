WITH {preprocessed},
ranked AS (SELECT *, row_number() OVER (ORDER BY event_ts, session_id, pos) - 1 AS rk, count(*) OVER () AS n FROM pre)
SELECT session_id, pos, item_id, event_ts,
  CASE WHEN rk < floor(n * (CAST(1 AS DOUBLE) - CAST(0.1 AS DOUBLE) - CAST(0.1 AS DOUBLE))) THEN 'train'
       WHEN rk < floor(n * (CAST(1 AS DOUBLE) - CAST(0.1 AS DOUBLE))) THEN 'validation' ELSE 'test' END AS split
FROM ranked
