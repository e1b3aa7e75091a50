-- uses: category_listings, sellable_items
WITH RECURSIVE listings AS (
    SELECT * FROM category_listings WHERE sku IN (SELECT sku FROM sellable_items)
), links AS (
    SELECT DISTINCT a.nav_category_id AS here, b.nav_category_id AS there
    FROM listings AS a
    JOIN listings AS b USING (sku)
), reached(nav_category_id, by_sku) AS (
    SELECT nav_category_id, min(sku) FROM listings GROUP BY nav_category_id
    UNION
    SELECT there, by_sku FROM reached JOIN links ON here = nav_category_id
)
SELECT
    sku,
    least(sku, min(by_sku)) AS group_sku,
    count(*) OVER (PARTITION BY group_sku) AS group_size
FROM sellable_items
LEFT JOIN listings USING (sku)
LEFT JOIN reached USING (nav_category_id)
GROUP BY sku
