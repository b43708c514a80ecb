-- Completed refreshes by tier, when each was due again, and the seconds it was overdue by 2027-01-10 12:00:00 at most.
WITH done AS (
    SELECT snapshot_id, lower(market) AS market, lower(tier) AS tier, as_of FROM refresh_runs
    WHERE lower(status) = 'done' AND run_id IS NOT NULL AND snapshot_id IS NOT NULL AND market IS NOT NULL
      AND tier IS NOT NULL AND as_of <= TIMESTAMP '2027-01-10 12:00:00'),
runs AS (
    SELECT DISTINCT d.snapshot_id, d.market, t.tier, d.as_of
    FROM done d JOIN (VALUES ('tick'), ('daily'), ('monthly')) t(tier) ON d.tier IN (t.tier, 'boot')),
due AS (
    SELECT *, CASE tier
        WHEN 'tick' THEN as_of + INTERVAL 5 MINUTE
        WHEN 'daily' THEN date_trunc('day', as_of - INTERVAL 1 MINUTE) + INTERVAL 1 DAY + INTERVAL 1 MINUTE
        ELSE date_trunc('month', as_of - INTERVAL 1 MINUTE) + INTERVAL 1 MONTH + INTERVAL 1 MINUTE END AS due_at,
        lead(as_of) OVER (PARTITION BY snapshot_id, market, tier ORDER BY as_of) AS next_as_of
    FROM runs)
SELECT *, greatest(0, date_diff('second', due_at, coalesce(next_as_of, TIMESTAMP '2027-01-10 12:00:00'))) AS late_seconds
FROM due
