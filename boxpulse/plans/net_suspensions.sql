-- ES and UK profiles whose suspensions outnumber reactivations within each period.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
markets(market) AS (VALUES ('es'), ('uk')),
hist AS (SELECT DISTINCT history_id, market, profile_id, action, created_at FROM ledger_history
         WHERE market IN ('es', 'uk') AND lower(action) IN ('suspend', 'reactivate')),
per AS (
    SELECT h.market, p.period, h.profile_id,
           sum(CASE WHEN lower(h.action) = 'suspend' THEN -1 ELSE 1 END) AS net
    FROM hist h JOIN periods p ON h.created_at >= p.lo AND h.created_at < p.hi
    GROUP BY 1, 2, 3),
counts AS (SELECT market, period, count(*) FILTER (WHERE net < 0) AS n FROM per GROUP BY 1, 2)
SELECT m.market, p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM markets m CROSS JOIN periods p LEFT JOIN counts c ON c.market = m.market AND c.period = p.period
