-- uses: keyed_clicks, sale_events
WITH counts AS (
    SELECT
        known.sku,
        (SELECT count(DISTINCT page_view_id) FROM keyed_clicks WHERE sku = known.sku) AS page_views,
        (
            SELECT count(DISTINCT page_view_id) FROM keyed_clicks
            WHERE sku = known.sku AND action_type IN ('to_cart', 'increment')
        ) AS cart_page_views,
        (
            SELECT count(DISTINCT event_id) FROM sale_events JOIN catalog_item USING (item_id)
            WHERE sku = known.sku AND qty > 0
        ) AS sale_count
    FROM (SELECT DISTINCT sku FROM catalog_item WHERE sku IS NOT NULL) AS known
)
SELECT
    *,
    cart_page_views / nullif(page_views, 0) AS cart_rate,
    sale_count / nullif(page_views, 0) AS sale_rate
FROM counts
