-- uses: sellable_items
SELECT DISTINCT sku, width_cm, height_cm, depth_cm, weight_kg, volume_liter FROM sellable_items
