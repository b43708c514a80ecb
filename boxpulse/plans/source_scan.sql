-- Rows stored in each source table.
SELECT 'subscriptions' AS "table", CAST(count(*) AS BIGINT) AS rows FROM subscriptions UNION ALL SELECT 'sub_cancellations' AS "table", CAST(count(*) AS BIGINT) AS rows FROM sub_cancellations UNION ALL SELECT 'invitations' AS "table", CAST(count(*) AS BIGINT) AS rows FROM invitations UNION ALL SELECT 'shop_orders' AS "table", CAST(count(*) AS BIGINT) AS rows FROM shop_orders UNION ALL SELECT 'shop_items' AS "table", CAST(count(*) AS BIGINT) AS rows FROM shop_items UNION ALL SELECT 'giftcards' AS "table", CAST(count(*) AS BIGINT) AS rows FROM giftcards UNION ALL SELECT 'ledger_subs' AS "table", CAST(count(*) AS BIGINT) AS rows FROM ledger_subs UNION ALL SELECT 'ledger_boxes' AS "table", CAST(count(*) AS BIGINT) AS rows FROM ledger_boxes UNION ALL SELECT 'ledger_history' AS "table", CAST(count(*) AS BIGINT) AS rows FROM ledger_history UNION ALL SELECT 'fr_lines' AS "table", CAST(count(*) AS BIGINT) AS rows FROM fr_lines UNION ALL SELECT 'fr_line_boxes' AS "table", CAST(count(*) AS BIGINT) AS rows FROM fr_line_boxes UNION ALL SELECT 'fr_history' AS "table", CAST(count(*) AS BIGINT) AS rows FROM fr_history
