-- Distinct US subscriptions cancelled per segment and period, reason 209 left out.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
segs(vertical_id, segment) AS (VALUES (1, 'women'), (2, 'men')),
counts AS (
    SELECT p.period, g.segment, count(DISTINCT c.subscription_id) AS n
    FROM sub_cancellations c
    JOIN subscriptions s ON s.id = c.subscription_id
    JOIN segs g ON g.vertical_id = s.vertical_id
    JOIN periods p ON c.created_at - INTERVAL 5 HOUR >= p.lo AND c.created_at - INTERVAL 5 HOUR < p.hi
    WHERE c.reason <> 209
    GROUP BY 1, 2)
SELECT g.segment, p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM segs g CROSS JOIN periods p LEFT JOIN counts c ON c.segment = g.segment AND c.period = p.period
