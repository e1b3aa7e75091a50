-- uses: scoring_sku_base
SELECT
    sku,
    item_id,
    coalesce(type_name, (
        SELECT type_name FROM scoring_sku_base
        GROUP BY 1 ORDER BY count(type_name) DESC, 1 LIMIT 1
    )) AS type_name,
    coalesce(brand_name, (
        SELECT brand_name FROM scoring_sku_base
        GROUP BY 1 ORDER BY count(brand_name) DESC, 1 LIMIT 1
    )) AS brand_name
FROM scoring_sku_base
