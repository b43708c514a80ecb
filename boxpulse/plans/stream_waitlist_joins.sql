-- Drained stream result: the same rows as the batch query at as_of 2027-01-10 12:00:00.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
lists(waitlist_id, segment) AS (VALUES (11, 'women'), (16, 'men')),
counts AS (
    SELECT p.period, l.segment, count(DISTINCT lower(i.email)) AS n
    FROM invitations i
    JOIN lists l ON l.waitlist_id = i.waitlist_id
    JOIN periods p ON i.created_at - INTERVAL 5 HOUR >= p.lo AND i.created_at - INTERVAL 5 HOUR < p.hi
    GROUP BY 1, 2)
SELECT l.segment, p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM lists l CROSS JOIN periods p LEFT JOIN counts c ON c.segment = l.segment AND c.period = p.period
