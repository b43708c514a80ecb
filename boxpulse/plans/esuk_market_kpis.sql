-- Every ES and UK tile value at as_of 2027-01-10 12:00:00 (34 rows).
SELECT market, 'women' AS segment, metric, period, measure, CAST(value AS BIGINT) AS value FROM (
    SELECT market, 'live_subscribers' AS metric, 'now' AS period, 'total' AS measure, sum(value) AS value
    FROM ({live_subs_ledger}) GROUP BY market
    UNION ALL SELECT market, 'new_subscriptions', period, measure, value FROM ({new_subs_by_giftcard})
    UNION ALL SELECT market, 'orders', period, 'total', value FROM ({orders_excluding_skus})
    UNION ALL SELECT market, 'cancellations', period, 'total', value FROM ({net_suspensions}))
