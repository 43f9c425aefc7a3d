req0 AS (SELECT request_id, payload,
           CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_obj
         FROM rec_requests),
req1 AS (SELECT request_id, is_obj,
           CASE WHEN is_obj THEN json_keys(payload) END AS keys,
           CASE WHEN is_obj THEN json_extract(payload, '$.item_sequence') END AS items_json,
           CASE WHEN is_obj THEN json_extract(payload, '$.top_k') END AS k_json,
           CASE WHEN is_obj THEN json_extract(payload, '$.session_id') END AS sid_json
         FROM req0),
req2 AS (SELECT *,
           CASE WHEN NOT is_obj THEN 'bad_json'
                WHEN len(list_filter(keys, lambda k: k NOT IN ('session_id', 'item_sequence', 'top_k'))) > 0 THEN 'unknown_field'
                WHEN items_json IS NULL OR json_type(items_json) <> 'ARRAY' OR json_array_length(items_json) < 1
                     OR json_array_length(items_json) > 100
                     OR len(list_filter(CAST(json_extract(items_json, '$[*]') AS JSON[]),
                                        lambda e: json_type(e) NOT IN ('UBIGINT', 'BIGINT')
                                                  OR TRY_CAST(e AS BIGINT) IS NULL OR TRY_CAST(e AS BIGINT) < 1)) > 0
                  THEN 'bad_items'
                WHEN k_json IS NOT NULL AND (json_type(k_json) NOT IN ('UBIGINT', 'BIGINT')
                     OR TRY_CAST(k_json AS BIGINT) IS NULL OR TRY_CAST(k_json AS BIGINT) NOT BETWEEN 1 AND 100)
                  THEN 'bad_top_k'
                WHEN sid_json IS NOT NULL AND (json_type(sid_json) NOT IN ('VARCHAR', 'NULL')
                     OR length(sid_json ->> '$') > 128) THEN 'bad_session_id'
           END AS reject_reason
         FROM req1),
requests AS (SELECT request_id, reject_reason IS NULL AS valid,
               CASE WHEN reject_reason IS NULL THEN sid_json ->> '$' END AS session_id,
               CASE WHEN reject_reason IS NULL THEN CAST(items_json AS BIGINT[]) END AS item_sequence,
               CASE WHEN reject_reason IS NULL THEN CAST(coalesce(TRY_CAST(k_json AS BIGINT), 10) AS INTEGER) END AS top_k,
               reject_reason
             FROM req2),
valid AS (SELECT * FROM requests WHERE valid),
req_items AS (SELECT request_id, top_k, unnest(item_sequence) AS item_id, unnest(range(1, len(item_sequence) + 1)) AS p,
                len(item_sequence) AS n FROM valid),
encoded AS (SELECT v.request_id,
              coalesce(list(vo.idx ORDER BY r.p) FILTER (WHERE vo.idx IS NOT NULL AND r.p > r.n - 20), []) AS encoded
            FROM valid v LEFT JOIN req_items r USING (request_id) LEFT JOIN vocab vo ON vo.item_id = r.item_id
            GROUP BY v.request_id)
