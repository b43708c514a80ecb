-- Signed balance per entity and period for the ledger (profiles) and FR (orders) cancellation metrics.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
hist AS (SELECT DISTINCT history_id, market, profile_id, action, created_at FROM ledger_history
         WHERE market IN ('es', 'uk') AND lower(action) IN ('suspend', 'reactivate'))
SELECT h.market, p.period, h.profile_id AS entity_id,
       CAST(sum(CASE WHEN lower(h.action) = 'suspend' THEN -1 ELSE 1 END) AS BIGINT) AS net
FROM hist h JOIN periods p ON h.created_at >= p.lo AND h.created_at < p.hi
GROUP BY 1, 2, 3
UNION ALL
SELECT 'fr' AS market, p.period, l.order_id AS entity_id, CAST(sum(h.action) AS BIGINT) AS net
FROM fr_history h JOIN fr_lines l ON l.line_id = h.line_id
JOIN periods p ON h.created_at >= p.lo AND h.created_at < p.hi
WHERE h.action IS NOT NULL
GROUP BY 1, 2, 3
