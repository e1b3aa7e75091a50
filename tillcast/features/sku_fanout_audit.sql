-- uses: category_peer_counts, price_asof, sellable_items, sku_sizes, warehouse_feature_matrix
SELECT
    m.sku,
    (SELECT count(*) FROM sellable_items WHERE sku = m.sku) AS item_count,
    (SELECT count(*) FROM price_asof WHERE sku = m.sku AND snapshot_date = DATE '2024-06-30')
        AS price_variants,
    (SELECT count(*) FROM sku_sizes WHERE sku = m.sku) AS size_variants,
    (SELECT count(*) FROM category_peer_counts WHERE sku = m.sku) AS peer_variants,
    matrix_rows
FROM (SELECT sku, count(*) AS matrix_rows FROM warehouse_feature_matrix GROUP BY sku) AS m
WHERE matrix_rows > 1
