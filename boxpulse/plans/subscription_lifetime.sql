-- Cumulative incidence of cancellation by reason and age in days, for US recurring subscriptions at 2027-01-10 12:00:00.
WITH lives AS (
    SELECT DISTINCT ON (s.id) CASE s.vertical_id WHEN 1 THEN 'women' ELSE 'men' END AS segment, c.reason,
           CAST(floor(epoch(coalesce(c.created_at, TIMESTAMP '2027-01-10 17:00:00') - s.created_at) / 86400) AS INTEGER) AS age
    FROM subscriptions s LEFT JOIN sub_cancellations c ON c.subscription_id = s.id AND c.reason <> 209
        AND c.created_at BETWEEN s.created_at AND TIMESTAMP '2027-01-10 17:00:00'
    WHERE s.subscription_type = 3 AND s.vertical_id IN (1, 2) AND s.created_at <= TIMESTAMP '2027-01-10 17:00:00'
    ORDER BY s.id, c.created_at, c.cancellation_id),
ages AS (
    SELECT a.segment, a.age, count(*) AS at_risk, count(*) FILTER (l.age = a.age AND l.reason IS NOT NULL) AS ended
    FROM (SELECT DISTINCT segment, age FROM lives WHERE reason IS NOT NULL) a
    JOIN lives l ON l.segment = a.segment AND l.age >= a.age GROUP BY 1, 2),
survival AS (
    SELECT *, coalesce(product(1 - ended / at_risk) OVER (PARTITION BY segment ORDER BY age
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS alive FROM ages),
reasons AS (SELECT segment, age, reason, count(*) AS cancelled FROM lives WHERE reason IS NOT NULL GROUP BY 1, 2, 3)
SELECT segment, age, reason, at_risk, cancelled,
       sum(alive * cancelled / at_risk) OVER (PARTITION BY segment, reason ORDER BY age) AS share
FROM reasons JOIN survival USING (segment, age)
