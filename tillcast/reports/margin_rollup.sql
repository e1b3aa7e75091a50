-- uses: sales_at_price
SELECT
    ['type_brand', 'type', 'total'][1 + grouping(type_id) + grouping(brand_id)] AS rollup_level,
    type_id,
    brand_id,
    count(*) AS sale_count,
    count(*) - count(revenue) AS unpriced_count,
    coalesce(sum(qty), 0)::BIGINT AS units,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(margin), 0) AS margin
FROM sales_at_price
LEFT JOIN catalog_item USING (item_id)
GROUP BY ROLLUP (type_id, brand_id)
HAVING count(*) > 0
