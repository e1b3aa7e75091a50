-- uses: sellable_sku_base
SELECT * FROM sellable_sku_base ORDER BY sku NULLS LAST, item_id LIMIT 100
