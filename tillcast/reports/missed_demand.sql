-- uses: click_feature_matrix, sellable_items
SELECT
    sku,
    CASE
        WHEN sku IN (SELECT sku FROM catalog_item WHERE enabled_for_sale = 1 AND free_qty > 0)
        THEN 'unclassified'
        WHEN sku IN (SELECT sku FROM catalog_item WHERE enabled_for_sale = 1) THEN 'out_of_stock'
        WHEN sku IN (SELECT sku FROM catalog_item) THEN 'disabled'
        ELSE 'unknown'
    END AS reason,
    sum(views_qty)::BIGINT AS views_qty,
    coalesce(sum(cart_qty), 0)::BIGINT AS cart_qty,
    count(*) AS active_days,
    max(event_date) AS last_date
FROM click_feature_matrix
ANTI JOIN sellable_items USING (sku)
GROUP BY sku
