-- uses: keyed_clicks, sale_events
WITH sales AS (
    SELECT DISTINCT event_id, sku, event_time AS sale_time
    FROM sale_events
    JOIN catalog_item USING (item_id)
    WHERE qty > 0 AND event_time IS NOT NULL AND sku IS NOT NULL
), carts AS (
    SELECT sku, event_time FROM keyed_clicks WHERE action_type IN ('to_cart', 'increment')
)
SELECT sales.*, count(event_time) AS cart_count, max(event_time) AS last_cart_time
FROM sales
LEFT JOIN carts
    ON sales.sku = carts.sku AND event_time BETWEEN sale_time - INTERVAL 1 HOUR AND sale_time
GROUP BY ALL
