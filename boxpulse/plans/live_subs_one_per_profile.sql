-- At most one live US subscription per profile: rows tested on their own fields, then ranked.
WITH prio(subscription_type, priority) AS (VALUES (3, 1), (4, 2), (1, 3)),
segs(vertical_id, segment) AS (VALUES (1, 'women'), (2, 'men')),
measures(measure) AS (VALUES ('self'), ('gift')),
live AS (
    SELECT s.*, p.priority FROM subscriptions s JOIN prio p ON p.subscription_type = s.subscription_type
    WHERE s.profile_id IS NOT NULL AND s.vertical_id IS NOT NULL
      AND ((s.subscription_type = 3 AND coalesce(s.status <> 0, true) AND s.billing_status = 1)
        OR (s.subscription_type = 4 AND coalesce(s.status <> 0, true) AND s.gift_status IN (2, 5))
        OR (s.subscription_type = 1 AND s.status = 1))),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id
                                 ORDER BY priority, boxes_remaining NULLS FIRST, id) AS rn
    FROM live),
counts AS (
    SELECT g.segment, CASE WHEN r.subscription_type = 4 THEN 'gift' ELSE 'self' END AS measure, count(*) AS n
    FROM ranked r JOIN segs g ON g.vertical_id = r.vertical_id WHERE r.rn = 1 GROUP BY 1, 2)
SELECT g.segment, m.measure, CAST(coalesce(c.n, 0) AS BIGINT) AS value
FROM segs g CROSS JOIN measures m LEFT JOIN counts c ON c.segment = g.segment AND c.measure = m.measure
