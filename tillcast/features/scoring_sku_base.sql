SELECT scoring_sku.sku, item_id, type_name, brand_name
FROM scoring_sku
LEFT JOIN catalog_item USING (sku)
LEFT JOIN item_type USING (type_id)
LEFT JOIN brand USING (brand_id)
