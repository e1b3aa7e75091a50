-- uses: category_listings, sku_units
SELECT
    nav_category_id,
    row_number() OVER (PARTITION BY nav_category_id ORDER BY units DESC, sku)::INTEGER
        AS sales_rank,
    sku,
    units,
    units / sum(units) OVER (PARTITION BY nav_category_id) AS unit_share
FROM category_listings
JOIN sku_units USING (sku)
QUALIFY sales_rank <= 10
