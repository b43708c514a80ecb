-- Live FR subscription lines: each is judged once, by what its boxes add up to.
WITH tally AS (
    SELECT line_id, count(*) FILTER (WHERE shipping_status_id IN (4, 5)) AS sent,
           count(*) FILTER (WHERE shipping_status_id IN (1, 2)) AS unsent,
           count(*) FILTER (WHERE box_id = 25 AND payment_status_id <> 7) > 0 AS paid_now
    FROM fr_line_boxes GROUP BY line_id),
judged AS (
    SELECT line_id, order_id, quantity, coalesce(upper(sub_active) = 'YES', false) AS active, paid_now,
           CASE WHEN quantity < 0 THEN 'current' WHEN sent > 0 THEN 'in_progress' ELSE 'not_started' END AS state,
           CASE WHEN quantity < 0 THEN 0 WHEN sent > 0 THEN sent ELSE unsent END AS boxes
    FROM fr_lines JOIN tally USING (line_id) WHERE order_status_id IN (1, 3))
SELECT line_id, order_id, quantity, state, CAST(boxes AS BIGINT) AS boxes FROM judged
WHERE (active OR state = 'in_progress') AND CASE state WHEN 'current' THEN paid_now ELSE boxes BETWEEN 1 AND quantity - 1 END
