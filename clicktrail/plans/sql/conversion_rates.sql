WITH v AS (SELECT count(*) AS views, count(DISTINCT user_id) AS viewers FROM view_log),
p AS (SELECT count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM purchase_log),
c AS (SELECT count(*) AS clicks FROM query_item_clicks)
SELECT views, clicks, purchases,
  CASE WHEN viewers = 0 THEN NULL ELSE 100.0 * buyers / viewers END AS buyer_pct,
  CASE WHEN views = 0 THEN NULL ELSE 100.0 * purchases / views END AS purchase_per_view_pct,
  CASE WHEN clicks = 0 THEN NULL ELSE 100.0 * purchases / clicks END AS purchase_per_click_pct
FROM v, p, c
