-- Stored rows, distinct rows and copies removed per duplicate-prone table.
SELECT 'invitations' AS "table", CAST((SELECT count(*) FROM invitations) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM invitations)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM invitations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invitations)) AS BIGINT) AS removed
UNION ALL
SELECT 'shop_orders' AS "table", CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS removed
UNION ALL
SELECT 'giftcards' AS "table", CAST((SELECT count(*) FROM giftcards) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM giftcards)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM giftcards) - (SELECT count(*) FROM (SELECT DISTINCT * FROM giftcards)) AS BIGINT) AS removed
UNION ALL
SELECT 'ledger_history' AS "table", CAST((SELECT count(*) FROM ledger_history) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_history)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM ledger_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_history)) AS BIGINT) AS removed
