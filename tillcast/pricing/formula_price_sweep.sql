-- uses: item_day_prices, sale_events
WITH levels AS (
    SELECT item_id, sum(qty) AS units
    FROM sale_events
    WHERE date_trunc('month', event_time) = DATE '2024-06-01'
    GROUP BY item_id
), swept AS (
    SELECT
        item_id,
        step::INTEGER AS step,
        sku,
        base_price,
        web_price * (1 + step / 100) AS web_price,
        (greatest(units, 0) * 10000 // ((100 + step) * (100 + step)))::BIGINT AS predicted_sales
    FROM catalog_item
    JOIN item_day_prices USING (item_id)
    LEFT JOIN levels USING (item_id), generate_series(0, 100) AS steps(step)
    WHERE snapshot_date = DATE '2024-06-30'
        AND sku IN (SELECT sku FROM scoring_sku)
        AND web_price IS NOT NULL
        AND base_price IS NOT NULL
)
SELECT *, predicted_sales * (web_price - base_price) AS profit FROM swept
