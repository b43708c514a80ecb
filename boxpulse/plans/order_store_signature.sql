-- Each qualifying US order with its sorted distinct store ids as text.
WITH o AS (
    SELECT DISTINCT market, order_id, created_at FROM shop_orders
    WHERE market = 'us' AND lower(status) IN ('complete', 'processing'))
SELECT o.order_id, o.created_at,
       array_to_string(list_sort(list_distinct(list(i.store_id))), ',') AS signature,
       CAST(count(DISTINCT i.store_id) AS BIGINT) AS stores
FROM o JOIN shop_items i ON i.market = o.market AND i.order_id = o.order_id
WHERE lower(i.product_type) IN ('simple', 'configurable') AND i.price > 0 AND i.store_id IS NOT NULL
GROUP BY o.order_id, o.created_at
