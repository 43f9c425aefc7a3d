WITH {split_log},
known AS (SELECT * FROM split WHERE split IN ('validation', 'test') AND item_id IN (SELECT item_id FROM vocab)),
counted AS (SELECT *, count(*) OVER (PARTITION BY session_id) AS n FROM known)
SELECT session_id, split, CAST(row_number() OVER (PARTITION BY session_id ORDER BY pos) AS INTEGER) AS pos, item_id
FROM counted WHERE n >= 2
