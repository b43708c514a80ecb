-- Every US tile value at as_of 2027-01-10 12:00:00 (46 rows).
SELECT 'us' AS market, segment, metric, period, measure, CAST(value AS BIGINT) AS value FROM (
    SELECT segment, 'live_subscribers' AS metric, 'now' AS period, 'total' AS measure, sum(value) AS value
    FROM ({live_subs_ranked}) GROUP BY segment
    UNION ALL SELECT segment, 'new_subscriptions', period, measure, value FROM ({new_subs_by_type})
    UNION ALL SELECT segment, 'orders', period, 'total', value FROM ({orders_by_store_mix})
    UNION ALL SELECT segment, 'cancellations', period, 'total', value FROM ({cancellations_by_reason})
    UNION ALL SELECT segment, 'waitlist_joins', period, 'total', value FROM ({waitlist_joins}))
