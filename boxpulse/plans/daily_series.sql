-- Every period metric per day from 2025-01-01 to 2027-01-10.
WITH us_new AS (
-- Active US recurring (self) and gift subscriptions created per period, by segment.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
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
),
us_orders AS (
-- US orders per period by the exact set of stores bought from, at as_of 2027-01-10 12:00:00.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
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
),
us_cancel AS (
-- Distinct US subscriptions cancelled per segment and period, reason 209 left out.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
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
),
us_lists AS (
-- Distinct lower-cased emails joining the women's (11) or men's (16) waitlist per period.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
lists(waitlist_id, segment) AS (VALUES (11, 'women'), (16, 'men')),
counts AS (
    SELECT p.period, l.segment, count(DISTINCT lower(i.email)) AS n
    FROM invitations i
    JOIN lists l ON l.waitlist_id = i.waitlist_id
    JOIN periods p ON i.created_at - INTERVAL 5 HOUR >= p.lo AND i.created_at - INTERVAL 5 HOUR < p.hi
    GROUP BY 1, 2)
SELECT l.segment, p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM lists l CROSS JOIN periods p LEFT JOIN counts c ON c.segment = l.segment AND c.period = p.period
),
eu_new AS (
-- New ES and UK subscriptions per period; a gift once per distinct card on the selling order.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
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
),
eu_orders AS (
-- ES and UK orders per period holding an item other than the market's own box or a gift card.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
markets(market) AS (VALUES ('es'), ('uk')),
o AS (
    SELECT DISTINCT market, order_id, created_at FROM shop_orders
    WHERE market IN ('es', 'uk') AND lower(status) IN ('processing', 'pending', 'complete', 'closed')
      AND EXISTS (SELECT 1 FROM shop_items i WHERE i.market = shop_orders.market AND i.order_id = shop_orders.order_id
                  AND i.sku IS NOT NULL AND NOT starts_with(lower(i.sku), lower(i.market) || '-jbx')
                  AND NOT starts_with(lower(i.sku), 'giftcard'))),
counts AS (
    SELECT o.market, p.period, count(*) AS n FROM o JOIN periods p ON o.created_at >= p.lo AND o.created_at < p.hi
    GROUP BY 1, 2)
SELECT m.market, p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM markets m CROSS JOIN periods p LEFT JOIN counts c ON c.market = m.market AND c.period = p.period
),
eu_cancel AS (
-- ES and UK profiles whose suspensions outnumber reactivations within each period.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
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
),
fr_new AS (SELECT period, measure, sum(value) AS value FROM (
-- New FR subscription lines per period in the ten term by gift tiles.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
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
) GROUP BY period, measure),
fr_orders AS (
-- FR orders per period with a product line.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
counts AS (
    SELECT p.period, count(DISTINCT l.order_id) AS n
    FROM fr_lines l JOIN periods p ON l.ordered_at >= p.lo AND l.ordered_at < p.hi
    WHERE l.order_status_id IN (1, 3) AND upper(l.type) = 'PROD'
    GROUP BY 1)
SELECT p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value FROM periods p LEFT JOIN counts c ON c.period = p.period
),
fr_cancel AS (
-- FR orders whose signed history nets negative within each period.
WITH periods AS (SELECT CAST(d AS DATE) AS period, d AS lo, d + INTERVAL 1 DAY AS hi
    FROM generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-01-10 00:00:00', INTERVAL 1 DAY) t(d)),
per AS (
    SELECT p.period, l.order_id, sum(h.action) AS net
    FROM fr_history h JOIN fr_lines l ON l.line_id = h.line_id
    JOIN periods p ON h.created_at >= p.lo AND h.created_at < p.hi
    GROUP BY 1, 2),
counts AS (SELECT period, count(*) FILTER (WHERE net < 0) AS n FROM per GROUP BY 1)
SELECT p.period, CAST(coalesce(c.n, 0) AS BIGINT) AS value FROM periods p LEFT JOIN counts c ON c.period = p.period
),
kpi AS (
    SELECT period, 'us' AS market, segment, 'new_subscriptions' AS metric, measure, value FROM us_new
    UNION ALL SELECT period, 'us', segment, 'orders', 'total', value FROM us_orders
    UNION ALL SELECT period, 'us', segment, 'cancellations', 'total', value FROM us_cancel
    UNION ALL SELECT period, 'us', segment, 'waitlist_joins', 'total', value FROM us_lists
    UNION ALL SELECT period, market, 'women', 'new_subscriptions', measure, value FROM eu_new
    UNION ALL SELECT period, market, 'women', 'orders', 'total', value FROM eu_orders
    UNION ALL SELECT period, market, 'women', 'cancellations', 'total', value FROM eu_cancel
    UNION ALL SELECT period, 'fr', 'women', 'new_subscriptions', measure, value FROM fr_new
    UNION ALL SELECT period, 'fr', 'women', 'orders', 'total', value FROM fr_orders
    UNION ALL SELECT period, 'fr', 'women', 'cancellations', 'total', value FROM fr_cancel)
SELECT period AS day, market, segment, metric, measure, CAST(value AS BIGINT) AS value FROM kpi
