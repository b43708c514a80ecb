-- New ES and UK subscriptions per period; a gift once per distinct card on the selling order.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
markets(market) AS (VALUES ('es'), ('uk')),
measures(measure) AS (VALUES ('self'), ('gift')),
cards AS (SELECT DISTINCT giftcard_id, market, order_id FROM giftcards WHERE order_id IS NOT NULL),
joined AS (
    SELECT s.market, s.created_at, c.giftcard_id
    FROM ledger_subs s LEFT JOIN cards c ON c.market = s.market AND c.order_id = s.order_id
    WHERE s.market IN ('es', 'uk')),
counts AS (
    SELECT j.market, p.period, CASE WHEN j.giftcard_id IS NULL THEN 'self' ELSE 'gift' END AS measure, count(*) AS n
    FROM joined j JOIN periods p ON j.created_at >= p.lo AND j.created_at < p.hi
    GROUP BY 1, 2, 3)
SELECT m.market, p.period, x.measure, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM markets m CROSS JOIN periods p CROSS JOIN measures x
LEFT JOIN counts c ON c.market = m.market AND c.period = p.period AND c.measure = x.measure
