-- ES and UK orders whose subscriptions are counted once per gift card, and the overcount.
WITH cards AS (
    SELECT market, order_id, count(DISTINCT giftcard_id) AS cards FROM giftcards
    WHERE market IN ('es', 'uk') AND order_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT giftcard_id) >= 2),
subs AS (
    SELECT market, order_id, count(*) AS subscriptions FROM ledger_subs
    WHERE market IN ('es', 'uk') AND order_id IS NOT NULL GROUP BY 1, 2)
SELECT c.market, c.order_id, CAST(c.cards AS BIGINT) AS cards, CAST(s.subscriptions AS BIGINT) AS subscriptions,
       CAST(s.subscriptions * (c.cards - 1) AS BIGINT) AS extra
FROM cards c JOIN subs s ON s.market = c.market AND s.order_id = c.order_id
