-- Pairs of products that orders of a market hold together, and how much more often than by chance.
WITH held AS (
    SELECT DISTINCT i.market, i.order_id, lower(i.sku) AS sku
    FROM shop_items i SEMI JOIN shop_orders o ON o.market = i.market AND o.order_id = i.order_id AND lower(o.status) IN (
        'complete', 'processing', CASE WHEN i.market <> 'us' THEN 'pending' END, CASE WHEN i.market <> 'us' THEN 'closed' END)
    WHERE NOT regexp_matches(lower(i.sku), '^(giftcard|es-jbx|uk-jbx)') AND (i.market IN ('es', 'uk') OR (
        i.market = 'us' AND lower(i.product_type) IN ('simple', 'configurable') AND i.price > 0 AND i.store_id IS NOT NULL))),
single AS (SELECT market, sku, count(*) AS orders FROM held GROUP BY 1, 2),
total AS (SELECT market, count(DISTINCT order_id) AS orders FROM held GROUP BY 1),
pairs AS (
    SELECT a.market, a.sku AS product_a, b.sku AS product_b, count(*) AS together
    FROM held a JOIN held b ON b.market = a.market AND b.order_id = a.order_id AND a.sku < b.sku GROUP BY 1, 2, 3)
SELECT p.market, product_a, product_b, a.orders AS orders_a, b.orders AS orders_b, together,
       together * t.orders / (a.orders * b.orders) AS lift
FROM pairs p JOIN single a ON a.market = p.market AND a.sku = product_a
JOIN single b ON b.market = p.market AND b.sku = product_b JOIN total t ON t.market = p.market
