-- New FR subscription lines per period in the ten term by gift tiles.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
tiles(measure, quantity) AS (VALUES ('gift', 1), ('gift', 3), ('gift', 6), ('gift', 12),
    ('self', 1), ('self', 3), ('self', 6), ('self', 12), ('self', -1), ('self', -12)),
lines AS (
    SELECT CASE WHEN gift_card_id <> 0 THEN 'gift' ELSE 'self' END AS measure, quantity, ordered_at
    FROM fr_lines
    WHERE order_status_id IN (1, 3) AND upper(type) = 'SUB' AND user_id <> 1 AND gift_card_id IS NOT NULL),
counts AS (
    SELECT p.period, t.measure, t.quantity, count(*) AS n
    FROM lines l JOIN tiles t ON t.measure = l.measure AND t.quantity = l.quantity
    JOIN periods p ON l.ordered_at >= p.lo AND l.ordered_at < p.hi
    GROUP BY 1, 2, 3)
SELECT p.period, t.measure, t.quantity, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM periods p CROSS JOIN tiles t
LEFT JOIN counts c ON c.period = p.period AND c.measure = t.measure AND c.quantity = t.quantity
