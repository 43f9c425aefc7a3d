{split_log},
cut AS (SELECT max(event_ts) - INTERVAL 7 DAY AS c FROM clean),
ref AS (SELECT clean.* FROM clean, cut WHERE event_ts < cut.c),
cur AS (SELECT clean.* FROM clean, cut WHERE event_ts >= cut.c)
