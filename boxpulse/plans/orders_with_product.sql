-- FR orders per period with a product line.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
counts AS (
    SELECT p.period, count(DISTINCT l.order_id) AS n
    FROM fr_lines l JOIN periods p ON l.ordered_at >= p.lo AND l.ordered_at < p.hi
    WHERE l.order_status_id IN (1, 3) AND upper(l.type) = 'PROD'
    GROUP BY 1)
SELECT p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value FROM periods p LEFT JOIN counts c ON c.period = p.period
