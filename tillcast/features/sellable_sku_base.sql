SELECT item_id, sku, type_name, brand_name
FROM catalog_item
JOIN brand USING (brand_id)
JOIN item_type USING (type_id)
WHERE enabled_for_sale = 1 AND free_qty > 0
