-- All-time suspension balance of each ES and UK recurring profile.
WITH hist AS (SELECT DISTINCT history_id, market, profile_id, action, created_at FROM ledger_history
              WHERE market IN ('es', 'uk') AND profile_id IS NOT NULL AND lower(action) IN ('suspend', 'reactivate'))
SELECT market, profile_id,
       CAST(sum(CASE WHEN lower(action) = 'suspend' THEN 1 ELSE 0 END) AS BIGINT) AS suspends,
       CAST(sum(CASE WHEN lower(action) = 'reactivate' THEN 1 ELSE 0 END) AS BIGINT) AS reactivations,
       CAST(sum(CASE WHEN lower(action) = 'reactivate' THEN 1 ELSE -1 END) AS BIGINT) AS balance,
       sum(CASE WHEN lower(action) = 'reactivate' THEN 1 ELSE -1 END) < 0 AS suspended
FROM hist GROUP BY market, profile_id
