-- Subscriptions with a row for the current (and next) cycle's box, and those settled for it.
WITH cycles(market, cycle, box) AS (VALUES ('es', 'current', 'BOX-2701'), ('es', 'next', 'BOX-2702'),
                                          ('uk', 'current', 'BOX-2701'), ('uk', 'next', 'BOX-2702'))
SELECT c.market, c.cycle, c.box,
       CAST((SELECT count(DISTINCT b.subscription_id) FROM ledger_boxes b
             WHERE b.market = c.market AND upper(b.box_sku) = c.box) AS BIGINT) AS subscriptions,
       CAST((SELECT count(DISTINCT b.subscription_id) FROM ledger_boxes b
             WHERE b.market = c.market AND upper(b.box_sku) = c.box
               AND lower(b.payment_status) IN ('paid_at', 'paid_at_time_of_order')) AS BIGINT) AS settled
FROM cycles c
UNION ALL
SELECT 'fr', 'current', '25',
       CAST(count(DISTINCT line_id) AS BIGINT),
       CAST(count(DISTINCT line_id) FILTER (WHERE payment_status_id IS NOT NULL AND payment_status_id <> 7) AS BIGINT)
FROM fr_line_boxes WHERE box_id = 25
