-- uses: click_feature_matrix, item_day_prices, scoring_sku_base, windowed_quotes, windowed_sales
WITH items AS (
    SELECT DISTINCT DATE '2024-06-30' AS snapshot_date, sku, item_id
    FROM scoring_sku_base
    WHERE sku IS NOT NULL
), sums AS (
    SELECT sku, sum(COLUMNS('^sales'))::BIGINT
    FROM windowed_sales JOIN items USING (snapshot_date, item_id)
    GROUP BY ALL
), prices AS (
    SELECT sku, base_price, web_price, start_price
    FROM item_day_prices JOIN items USING (snapshot_date, item_id)
), quotes AS (
    SELECT
        sku,
        count(price) AS competitor_qty,
        min(price) AS min_competitor_price,
        avg(price) AS avg_competitor_price,
        max(price) AS max_competitor_price
    FROM windowed_quotes JOIN items USING (snapshot_date, item_id)
    GROUP BY ALL
), peers AS (
    SELECT DISTINCT sku, count(*) OVER (PARTITION BY nav_category_id) AS peer_qty
    FROM nav_category JOIN items USING (sku)
    WHERE nav_category_id IS NOT NULL
)
SELECT DISTINCT
    sku, sales, sales_n, sales_2n, sales_3n, sales_4n,
    base_price, web_price, start_price, width_cm, height_cm, depth_cm, weight_kg, volume_liter,
    1 AS day_of_week,
    competitor_qty, min_competitor_price, avg_competitor_price, max_competitor_price,
    peer_qty, views_qty, cart_qty
FROM (SELECT DISTINCT sku FROM items)
LEFT JOIN sums USING (sku)
LEFT JOIN prices USING (sku)
LEFT JOIN catalog_item USING (sku)
LEFT JOIN quotes USING (sku)
LEFT JOIN peers USING (sku)
LEFT JOIN (SELECT * FROM click_feature_matrix WHERE event_date = DATE '2024-06-30') USING (sku)
