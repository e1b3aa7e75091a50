-- uses: feature_history, history_dates, sale_events, sellable_items
WITH sums AS (
    SELECT
        snapshot_date,
        sku,
        sum(qty) FILTER (snapshot_date - event_time::DATE = 0)::BIGINT AS sales,
        sum(qty) FILTER (snapshot_date - event_time::DATE = 2)::BIGINT AS sales_n,
        sum(qty) FILTER (snapshot_date - event_time::DATE BETWEEN 2 AND 3)::BIGINT AS sales_2n,
        sum(qty) FILTER (snapshot_date - event_time::DATE BETWEEN 2 AND 4)::BIGINT AS sales_3n,
        sum(qty) FILTER (snapshot_date - event_time::DATE BETWEEN 2 AND 5)::BIGINT AS sales_4n
    FROM sale_events
    JOIN sellable_items USING (item_id)
    JOIN history_dates ON event_time::DATE BETWEEN snapshot_date - 5 AND snapshot_date
    GROUP BY ALL
), quotes AS (
    SELECT
        price_time::DATE AS snapshot_date,
        sku,
        count(price) AS competitor_qty,
        min(price) AS min_competitor_price,
        avg(price) AS avg_competitor_price,
        max(price) AS max_competitor_price
    FROM competitor_price
    JOIN sellable_items USING (item_id)
    GROUP BY ALL
)
SELECT
    snapshot_date,
    sku,
    sums.* EXCLUDE (snapshot_date, sku),
    base_price, web_price, start_price, width_cm, height_cm, depth_cm, weight_kg, volume_liter,
    (dayofweek(snapshot_date) + 1)::INTEGER AS day_of_week,
    quotes.* EXCLUDE (snapshot_date, sku),
    peer_qty, views_qty, cart_qty
FROM feature_history
LEFT JOIN sums USING (snapshot_date, sku)
LEFT JOIN quotes USING (snapshot_date, sku)
