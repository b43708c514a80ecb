-- Live US subscriptions as the ranked profile query counts them: a correlated top-1 per pool.
WITH prio(subscription_type, priority) AS (VALUES (3, 1), (4, 2), (1, 3)),
segs(vertical_id, segment) AS (VALUES (1, 'women'), (2, 'men')),
measures(measure) AS (VALUES ('self'), ('gift')),
cand AS (
    SELECT s.*, p.priority FROM subscriptions s JOIN prio p ON p.subscription_type = s.subscription_type
    WHERE s.profile_id IS NOT NULL AND s.vertical_id IS NOT NULL),
counted AS (
    SELECT c.vertical_id, CASE WHEN c.subscription_type = 4 THEN 'gift' ELSE 'self' END AS measure
    FROM cand c
    WHERE (c.subscription_type = 3 AND coalesce(c.status <> 0, true) AND c.id = (
              SELECT c2.id FROM cand c2
              WHERE c2.profile_id = c.profile_id AND c2.subscription_type = 3 AND c2.billing_status = 1
              ORDER BY c2.priority, c2.boxes_remaining NULLS FIRST, c2.id LIMIT 1))
       OR (c.subscription_type = 4 AND coalesce(c.status <> 0, true) AND c.id = (
              SELECT c2.id FROM cand c2
              WHERE c2.profile_id = c.profile_id AND c2.subscription_type = 4 AND c2.gift_status IN (2, 5)
              ORDER BY c2.priority, c2.boxes_remaining NULLS FIRST, c2.id LIMIT 1))
       OR (c.subscription_type = 1 AND c.status = 1 AND c.id = (
              SELECT c2.id FROM cand c2 WHERE c2.profile_id = c.profile_id
              ORDER BY c2.priority, c2.boxes_remaining NULLS FIRST, c2.id LIMIT 1))),
counts AS (
    SELECT g.segment, c.measure, count(*) AS n FROM counted c JOIN segs g ON g.vertical_id = c.vertical_id
    GROUP BY 1, 2)
SELECT g.segment, m.measure, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM segs g CROSS JOIN measures m LEFT JOIN counts c ON c.segment = g.segment AND c.measure = m.measure
