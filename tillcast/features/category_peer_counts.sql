-- uses: sellable_items
SELECT DISTINCT sku, count(*) OVER (PARTITION BY nav_category_id) AS peer_qty
FROM nav_category
JOIN sellable_items USING (sku)
WHERE nav_category_id IS NOT NULL
