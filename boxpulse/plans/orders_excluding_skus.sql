-- ES and UK orders per period holding an item other than the market's own box or a gift card.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
markets(market) AS (VALUES ('es'), ('uk')),
o AS (
    SELECT DISTINCT market, order_id, created_at FROM shop_orders
    WHERE market IN ('es', 'uk') AND lower(status) IN ('processing', 'pending', 'complete', 'closed')
      AND EXISTS (SELECT 1 FROM shop_items i WHERE i.market = shop_orders.market AND i.order_id = shop_orders.order_id
                  AND i.sku IS NOT NULL AND NOT starts_with(lower(i.sku), lower(i.market) || '-jbx')
                  AND NOT starts_with(lower(i.sku), 'giftcard'))),
counts AS (
    SELECT o.market, p.period, count(*) AS n FROM o JOIN periods p ON o.created_at >= p.lo AND o.created_at < p.hi
    GROUP BY 1, 2)
SELECT m.market, p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM markets m CROSS JOIN periods p LEFT JOIN counts c ON c.market = m.market AND c.period = p.period
