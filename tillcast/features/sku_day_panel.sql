-- uses: click_feature_matrix, history_dates, item_day_prices, sale_events, sellable_items
WITH sold AS (
    SELECT event_time::DATE AS snapshot_date, sku, sum(qty)::BIGINT AS units
    FROM sale_events JOIN sellable_items USING (item_id)
    GROUP BY ALL
), prices AS (
    SELECT snapshot_date, sku, web_price, base_price
    FROM item_day_prices JOIN sellable_items USING (item_id)
    QUALIFY item_id = min(item_id) OVER (PARTITION BY snapshot_date, sku)
), quotes AS (
    SELECT price_time::DATE AS snapshot_date, sku, min(price) AS min_competitor_price
    FROM competitor_price JOIN sellable_items USING (item_id)
    WHERE price > 0
    GROUP BY ALL
), clicks AS (
    SELECT event_date AS snapshot_date, sku, views_qty, cart_qty FROM click_feature_matrix
)
SELECT
    snapshot_date,
    sku,
    (dayofweek(snapshot_date) + 1)::INTEGER AS day_of_week,
    coalesce(units, 0) AS units,
    web_price,
    base_price,
    min_competitor_price,
    coalesce(views_qty, 0) AS views_qty,
    coalesce(cart_qty, 0) AS cart_qty
FROM (SELECT DISTINCT snapshot_date, sku FROM history_dates, sellable_items)
LEFT JOIN sold USING (snapshot_date, sku)
LEFT JOIN prices USING (snapshot_date, sku)
LEFT JOIN quotes USING (snapshot_date, sku)
LEFT JOIN clicks USING (snapshot_date, sku)
