-- US orders per period by the exact set of stores bought from, at as_of 2027-01-10 12:00:00.
WITH periods(period, lo, hi) AS (VALUES
    ('today', TIMESTAMP '2027-01-10 00:00:00', TIMESTAMP '2027-01-11 00:00:00'),
    ('yesterday', TIMESTAMP '2027-01-09 00:00:00', TIMESTAMP '2027-01-10 00:00:00'),
    ('this_month', TIMESTAMP '2027-01-01 00:00:00', TIMESTAMP '2027-02-01 00:00:00'),
    ('last_month', TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00')),
segs(signature, segment) AS (VALUES ('1', 'women'), ('4', 'men'), ('1,4', 'mixed')),
o AS (
    SELECT DISTINCT market, order_id, created_at FROM shop_orders
    WHERE market = 'us' AND lower(status) IN ('complete', 'processing')),
sig AS (
    SELECT o.order_id, o.created_at,
           array_to_string(list_sort(list_distinct(list(i.store_id))), ',') AS signature
    FROM o JOIN shop_items i ON i.market = o.market AND i.order_id = o.order_id
    WHERE lower(i.product_type) IN ('simple', 'configurable') AND i.price > 0 AND i.store_id IS NOT NULL
    GROUP BY o.order_id, o.created_at),
counts AS (
    SELECT p.period, s.segment, count(*) AS n
    FROM sig JOIN segs s ON s.signature = sig.signature
    JOIN periods p ON sig.created_at - INTERVAL 5 HOUR >= p.lo AND sig.created_at - INTERVAL 5 HOUR < p.hi
    GROUP BY p.period, s.segment)
SELECT s.segment, p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM segs s CROSS JOIN periods p
LEFT JOIN counts c ON c.segment = s.segment AND c.period = p.period
