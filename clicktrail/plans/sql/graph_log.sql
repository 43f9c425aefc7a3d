{split_log},
eval_kept AS (SELECT session_id, pos, item_id, split
              FROM (SELECT *, count(*) OVER (PARTITION BY session_id) AS n FROM split
                    WHERE split IN ('validation', 'test') AND item_id IN (SELECT item_id FROM vocab))
              WHERE n >= 2),
final_rows AS (SELECT session_id, pos, item_id, split FROM train UNION ALL SELECT * FROM eval_kept),
enc AS (SELECT f.session_id, f.pos, f.split, v.idx FROM final_rows f JOIN vocab v USING (item_id)),
node_firsts AS (SELECT session_id, idx, min(pos) AS fp FROM enc GROUP BY session_id, idx),
nodes AS (SELECT session_id, idx, fp, row_number() OVER (PARTITION BY session_id ORDER BY fp) - 1 AS node FROM node_firsts),
seqs AS (SELECT e.session_id, any_value(e.split) AS split, list(e.idx ORDER BY e.pos) AS items, list(n.node ORDER BY e.pos) AS aliases,
           count(*) AS len FROM enc e JOIN nodes n USING (session_id, idx) GROUP BY e.session_id),
node_lists AS (SELECT session_id, list(idx ORDER BY fp) AS xs, list(fp ORDER BY fp) AS fps FROM nodes GROUP BY session_id),
prefixes AS (SELECT s.*, nl.xs, nl.fps, unnest(range(1, s.len)) AS i FROM seqs s JOIN node_lists nl USING (session_id)),
graphs AS (SELECT split, session_id, i AS item_seq_len, xs[1:len(list_filter(fps, lambda f: f <= i))] AS x,
             aliases[1:i] AS alias_inputs, [aliases[1:i - 1], aliases[2:i]] AS edge_index, items[1:i] AS inputs,
             items[i + 1] AS pos_items FROM prefixes),
train_graphs AS (SELECT * FROM graphs WHERE split = 'train'),
popularity AS (SELECT idx, count(*) AS n
               FROM (SELECT unnest(x) AS idx FROM train_graphs UNION ALL SELECT pos_items FROM train_graphs)
               GROUP BY idx),
pairs AS (SELECT inputs[j] AS src, inputs[j + 1] AS dst
          FROM (SELECT inputs, unnest(range(1, len(inputs))) AS j FROM train_graphs)),
transitions AS (SELECT src, dst, count(*) AS n FROM pairs WHERE src <> 0 AND dst <> 0 GROUP BY src, dst)
