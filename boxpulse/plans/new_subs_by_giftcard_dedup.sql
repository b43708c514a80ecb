-- New ES and UK subscriptions per period, gift if the selling order bought any card, each counted once.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
markets(market) AS (VALUES ('es'), ('uk')),
measures(measure) AS (VALUES ('self'), ('gift')),
flagged AS (
    SELECT s.market, s.created_at,
           EXISTS (SELECT 1 FROM giftcards c WHERE c.market = s.market AND c.order_id = s.order_id) AS gift
    FROM ledger_subs s WHERE s.market IN ('es', 'uk')),
counts AS (
    SELECT f.market, p.period, CASE WHEN f.gift THEN 'gift' ELSE 'self' END AS measure, count(*) AS n
    FROM flagged f JOIN periods p ON f.created_at >= p.lo AND f.created_at < p.hi
    GROUP BY 1, 2, 3)
SELECT m.market, p.period, x.measure, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM markets m CROSS JOIN periods p CROSS JOIN measures x
LEFT JOIN counts c ON c.market = m.market AND c.period = p.period AND c.measure = x.measure
