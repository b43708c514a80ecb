-- Active US recurring (self) and gift subscriptions created per period, by segment.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
segs(vertical_id, segment) AS (VALUES (1, 'women'), (2, 'men')),
measures(subscription_type, measure) AS (VALUES (3, 'self'), (4, 'gift')),
counts AS (
    SELECT p.period, g.segment, m.measure, count(*) AS n
    FROM subscriptions s
    JOIN segs g ON g.vertical_id = s.vertical_id
    JOIN measures m ON m.subscription_type = s.subscription_type
    JOIN periods p ON s.created_at - INTERVAL 5 HOUR >= p.lo AND s.created_at - INTERVAL 5 HOUR < p.hi
    WHERE s.is_active = 1
    GROUP BY 1, 2, 3)
SELECT g.segment, p.period, m.measure, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM segs g CROSS JOIN periods p CROSS JOIN measures m
LEFT JOIN counts c ON c.segment = g.segment AND c.period = p.period AND c.measure = m.measure
