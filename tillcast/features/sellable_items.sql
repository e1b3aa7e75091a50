-- uses: sellable_sku_base
SELECT * FROM catalog_item
WHERE sku IS NOT NULL AND item_id IN (SELECT item_id FROM sellable_sku_base)
