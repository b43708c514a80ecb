-- Live ES and UK subscriptions: each is judged once, by what its boxes and the pauses of its profile add up to.
-- A recurring one needs this month's box paid, or next month's, and no open pause; a fixed term needs boxes left to send.
WITH tally AS (
    SELECT market, subscription_id,
           count(*) FILTER (WHERE lower(payment_status) LIKE 'paid%') AS paid,
           count(*) FILTER (WHERE lower(shipping_status) IN ('shipping', 'shipped')) AS sent,
           count(*) FILTER (WHERE lower(payment_status) LIKE 'paid%' AND lower(shipping_status) IN ('shipping', 'shipped')) AS paid_and_sent,
           min(upper(box_sku)) FILTER (WHERE lower(payment_status) IN ('paid_at', 'paid_at_time_of_order')
                                       AND upper(box_sku) IN ('BOX-2701', 'BOX-2702')) AS earliest_box
    FROM ledger_boxes GROUP BY market, subscription_id),
paused AS (
    SELECT market, profile_id FROM (SELECT DISTINCT * FROM ledger_history)
    WHERE profile_id IS NOT NULL GROUP BY market, profile_id
    HAVING count(*) FILTER (WHERE lower(action) = 'suspend') > count(*) FILTER (WHERE lower(action) = 'reactivate')),
judged AS (
    SELECT market, subscription_id, duration,
           CASE WHEN duration > 0 AND sent = 0 THEN 'not_started' WHEN duration > 0 THEN 'in_progress'
                WHEN earliest_box = 'BOX-2701' THEN 'current' ELSE 'next' END AS state,
           CASE WHEN duration < 0 THEN 0 WHEN sent = 0 THEN paid ELSE paid_and_sent END AS boxes,
           duration < 0 AND earliest_box IS NOT NULL AND (market, coalesce(profile_id, -1)) NOT IN (FROM paused) AS renewing
    FROM ledger_subs JOIN tally USING (market, subscription_id) WHERE market IN ('es', 'uk'))
SELECT market, subscription_id, duration, state, CAST(boxes AS BIGINT) AS boxes
FROM judged WHERE renewing OR boxes BETWEEN 1 AND duration - 1
