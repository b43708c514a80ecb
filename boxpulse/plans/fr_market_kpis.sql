-- Every FR tile value at as_of 2027-01-10 12:00:00 (17 rows).
SELECT 'fr' AS market, 'women' AS segment, metric, period, measure, CAST(value AS BIGINT) AS value FROM (
    SELECT 'live_subscribers' AS metric, 'now' AS period, 'total' AS measure, sum(value) AS value
    FROM ({live_subs_order_lines})
    UNION ALL SELECT 'new_subscriptions', period, measure, sum(value) FROM ({new_subs_by_term}) GROUP BY period, measure
    UNION ALL SELECT 'orders', period, 'total', value FROM ({orders_with_product})
    UNION ALL SELECT 'cancellations', period, 'total', value FROM ({net_cancellations}))
