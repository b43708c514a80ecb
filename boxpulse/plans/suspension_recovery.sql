-- Pauses of ES and UK subscribers by the month in which they began, with the median days until the return.
WITH events AS (
    SELECT DISTINCT ON (history_id) market, profile_id, history_id, created_at, upper(action) = 'SUSPEND' AS stop
    FROM ledger_history
    WHERE market IN ('es', 'uk') AND upper(action) IN ('SUSPEND', 'REACTIVATE') AND profile_id IS NOT NULL
      AND created_at IS NOT NULL),
placed AS (
    SELECT *, lag(stop) OVER w AS stopped_before,
           min(CASE WHEN NOT stop THEN created_at END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended
    FROM events WINDOW w AS (PARTITION BY market, profile_id ORDER BY created_at, history_id))
SELECT market, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS pauses, count(ended) AS returned,
       median(date_diff('second', created_at, ended) / 86400) AS median_days
FROM placed WHERE stop AND stopped_before IS NOT TRUE GROUP BY 1, 2
