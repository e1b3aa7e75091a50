-- uses: feature_history
SELECT DISTINCT
    sku, sales, base_price, web_price, start_price,
    width_cm, height_cm, depth_cm, weight_kg, volume_liter
FROM feature_history
WHERE snapshot_date = DATE '2024-06-28'
