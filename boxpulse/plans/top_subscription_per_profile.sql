-- Each US profile's best-ranked subscription and its number of candidates.
WITH prio(subscription_type, priority) AS (VALUES (3, 1), (4, 2), (1, 3)),
cand AS (
    SELECT s.id, s.profile_id, s.subscription_type, s.boxes_remaining, p.priority
    FROM subscriptions s JOIN prio p ON p.subscription_type = s.subscription_type
    WHERE s.profile_id IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY priority, boxes_remaining NULLS FIRST, id) AS rn,
           count(*) OVER (PARTITION BY profile_id) AS candidates
    FROM cand)
SELECT profile_id, id AS subscription_id, subscription_type, CAST(candidates AS BIGINT) AS candidates
FROM ranked WHERE rn = 1
