-- Rows and distinct ids per market of the six per-market tables.
SELECT 'shop_orders' AS "table", market, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT order_id) AS BIGINT) AS keys FROM shop_orders GROUP BY market
UNION ALL
SELECT 'shop_items' AS "table", market, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT item_id) AS BIGINT) AS keys FROM shop_items GROUP BY market
UNION ALL
SELECT 'giftcards' AS "table", market, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT giftcard_id) AS BIGINT) AS keys FROM giftcards GROUP BY market
UNION ALL
SELECT 'ledger_subs' AS "table", market, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT subscription_id) AS BIGINT) AS keys FROM ledger_subs GROUP BY market
UNION ALL
SELECT 'ledger_boxes' AS "table", market, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT detail_id) AS BIGINT) AS keys FROM ledger_boxes GROUP BY market
UNION ALL
SELECT 'ledger_history' AS "table", market, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT history_id) AS BIGINT) AS keys FROM ledger_history GROUP BY market
