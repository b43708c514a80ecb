-- Recurring subscriptions of each signup month with a paid box in each later month, up to January 2027.
WITH subs AS (
    SELECT DISTINCT market, subscription_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort
    FROM ledger_subs WHERE market IN ('es', 'uk') AND duration < 0
    UNION ALL
    SELECT 'fr', line_id, CAST(date_trunc('month', ordered_at) AS DATE)
    FROM fr_lines WHERE upper(type) = 'SUB' AND quantity < 0 AND order_status_id IN (1, 3) AND user_id <> 1),
cohorts AS (
    SELECT market, cohort, count(*) AS subscribers FROM subs WHERE cohort <= DATE '2027-01-01' GROUP BY 1, 2),
paid AS (
    SELECT market, subscription_id, CAST(try_strptime(lower(box_sku), 'box-%y%m') AS DATE) AS month
    FROM ledger_boxes WHERE lower(payment_status) IN ('paid_at', 'paid_at_time_of_order')
    UNION
    SELECT 'fr', line_id, CAST(DATE '2024-12-01' + to_months(box_id) AS DATE) FROM fr_line_boxes WHERE payment_status_id <> 7),
grid AS (
    SELECT c.*, CAST(m AS INTEGER) AS month_no, CAST(cohort + to_months(CAST(m AS INTEGER)) AS DATE) AS month
    FROM cohorts c, unnest(range(0, date_diff('month', cohort, DATE '2027-01-01') + 1)) t(m)),
kept AS (
    SELECT s.market, s.cohort, p.month, count(*) AS retained
    FROM subs s JOIN paid p ON p.market = s.market AND p.subscription_id = s.subscription_id GROUP BY 1, 2, 3)
SELECT g.market, g.cohort, g.month_no, g.subscribers, coalesce(k.retained, 0) AS retained,
       coalesce(k.retained, 0) / g.subscribers AS share
FROM grid g LEFT JOIN kept k ON k.market = g.market AND k.cohort = g.cohort AND k.month = g.month
