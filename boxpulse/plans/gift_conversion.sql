-- US profiles whose first subscription was a gift, by its month and segment, and how many subscribed later.
WITH s AS (
    SELECT profile_id, id, vertical_id, subscription_type AS kind, created_at - INTERVAL 5 HOUR AS since
    FROM subscriptions WHERE profile_id IS NOT NULL AND created_at IS NOT NULL),
gifts AS (
    SELECT * FROM s WHERE kind = 4 QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY since, id) = 1),
began AS (
    SELECT g.*, EXISTS (SELECT 1 FROM s WHERE s.profile_id = g.profile_id AND s.kind = 3 AND s.since > g.since) AS later
    FROM gifts g
    WHERE g.vertical_id IN (1, 2)
      AND NOT EXISTS (SELECT 1 FROM s WHERE s.profile_id = g.profile_id AND s.kind = 3 AND s.since <= g.since))
SELECT CASE vertical_id WHEN 1 THEN 'women' ELSE 'men' END AS segment, CAST(date_trunc('month', since) AS DATE) AS month,
       count(*) AS profiles, count(*) FILTER (WHERE later) AS converted, avg(CAST(later AS DOUBLE)) AS share
FROM began GROUP BY 1, 2
