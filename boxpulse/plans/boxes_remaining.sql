-- ES and UK fixed terms with boxes sent (paid and shipped) and boxes left.
WITH sent AS (
    SELECT s.market, s.subscription_id, s.duration, count(*) AS sent
    FROM ledger_subs s JOIN ledger_boxes b ON b.market = s.market AND b.subscription_id = s.subscription_id
    WHERE s.market IN ('es', 'uk') AND s.duration > 0 AND lower(b.payment_status) LIKE 'paid%'
      AND lower(b.shipping_status) IN ('shipping', 'shipped')
    GROUP BY 1, 2, 3)
SELECT market, subscription_id, duration, CAST(sent AS BIGINT) AS sent, CAST(duration - sent AS BIGINT) AS remaining
FROM sent WHERE duration - sent > 0
