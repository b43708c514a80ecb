-- Paying subscriptions of ES, UK and FR at the start and end of each month, and what changed in between.
WITH subs AS (
    SELECT DISTINCT market, subscription_id, sign(duration) AS term FROM ledger_subs WHERE market IN ('es', 'uk')
    UNION ALL
    SELECT 'fr', line_id, sign(quantity) FROM fr_lines WHERE order_status_id IN (1, 3)),
paid AS (
    SELECT market, subscription_id, CAST(try_strptime(lower(box_sku), 'box-%y%m') AS DATE) AS month
    FROM ledger_boxes WHERE lower(payment_status) IN ('paid_at', 'paid_at_time_of_order')
    UNION
    SELECT 'fr', line_id, CAST(DATE '2024-12-01' + to_months(box_id) AS DATE) FROM fr_line_boxes WHERE payment_status_id <> 7),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)),
active AS (
    SELECT market, subscription_id, CASE WHEN term < 0 THEN 'recurring' ELSE 'fixed' END AS kind, month
    FROM subs JOIN paid USING (market, subscription_id) SEMI JOIN months USING (month) WHERE term <> 0),
state AS (
    SELECT s.market, s.kind, m.month, a.month IS NOT NULL AS now, b.month IS NOT NULL AS before, s.began < m.month AS known
    FROM (SELECT market, subscription_id, kind, min(month) AS began FROM active GROUP BY 1, 2, 3) s CROSS JOIN months m
    LEFT JOIN active a ON a.market = s.market AND a.subscription_id = s.subscription_id AND a.month = m.month
    LEFT JOIN active b ON b.market = s.market AND b.subscription_id = s.subscription_id AND b.month = m.month - INTERVAL 1 MONTH)
SELECT g.market, g.kind, g.month, count(*) FILTER (before) AS opening, count(*) FILTER (now AND NOT known) AS new,
       count(*) FILTER (now AND known AND NOT before) AS returned, count(*) FILTER (before AND NOT now) AS lost,
       count(*) FILTER (now) AS closing
FROM (SELECT * FROM (VALUES ('es'), ('uk'), ('fr')) a(market), (VALUES ('recurring'), ('fixed')) b(kind), months) g
LEFT JOIN state USING (market, kind, month) GROUP BY 1, 2, 3
