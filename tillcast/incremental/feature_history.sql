-- uses: category_peer_counts, click_feature_matrix, competitor_price_stats, history_dates
-- uses: price_asof, sellable_items, sku_sizes, windowed_sales
WITH sums AS (
    SELECT snapshot_date, sku, sum(COLUMNS('^sales'))::BIGINT
    FROM windowed_sales
    JOIN sellable_items USING (item_id)
    GROUP BY ALL
), clicks AS (
    SELECT event_date AS snapshot_date, sku, views_qty, cart_qty FROM click_feature_matrix
)
SELECT DISTINCT
    snapshot_date, sku, sales, sales_n, sales_2n, sales_3n, sales_4n,
    base_price, web_price, start_price, width_cm, height_cm, depth_cm, weight_kg, volume_liter,
    1 AS day_of_week,
    competitor_qty, min_competitor_price, avg_competitor_price, max_competitor_price,
    peer_qty, views_qty, cart_qty
FROM (SELECT DISTINCT snapshot_date, sku FROM history_dates, sellable_items)
LEFT JOIN sums USING (snapshot_date, sku)
LEFT JOIN price_asof USING (snapshot_date, sku)
LEFT JOIN sku_sizes USING (sku)
LEFT JOIN competitor_price_stats USING (snapshot_date, sku)
LEFT JOIN category_peer_counts USING (sku)
LEFT JOIN clicks USING (snapshot_date, sku)
