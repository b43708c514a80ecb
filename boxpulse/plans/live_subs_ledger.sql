-- Live ES and UK subscriptions per market and state.
SELECT market, state, count(subscription_id) AS value
FROM (SELECT unnest(['es', 'uk']) AS market) CROSS JOIN (SELECT unnest(['current', 'next', 'in_progress', 'not_started']) AS state)
LEFT JOIN ({live_cohort_union}) USING (market, state) GROUP BY market, state
