-- ES and UK fixed terms paid but never shipped.
SELECT s.market, s.subscription_id, s.duration,
       CAST(count(*) FILTER (WHERE lower(b.payment_status) LIKE 'paid%') AS BIGINT) AS paid_boxes
FROM ledger_subs s JOIN ledger_boxes b ON b.market = s.market AND b.subscription_id = s.subscription_id
WHERE s.market IN ('es', 'uk') AND s.duration > 0
GROUP BY s.market, s.subscription_id, s.duration
HAVING count(*) FILTER (WHERE lower(b.payment_status) LIKE 'paid%') > 0
   AND count(*) FILTER (WHERE lower(b.shipping_status) IN ('shipping', 'shipped')) = 0
