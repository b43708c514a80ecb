-- FR orders whose signed history nets negative within each period.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
per AS (
    SELECT p.period, l.order_id, sum(h.action) AS net
    FROM fr_history h JOIN fr_lines l ON l.line_id = h.line_id
    JOIN periods p ON h.created_at >= p.lo AND h.created_at < p.hi
    GROUP BY 1, 2),
counts AS (SELECT period, count(*) FILTER (WHERE net < 0) AS n FROM per GROUP BY 1)
SELECT p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value FROM periods p LEFT JOIN counts c ON c.period = p.period
