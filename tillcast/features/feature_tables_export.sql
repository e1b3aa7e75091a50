-- uses: click_feature_matrix, warehouse_feature_matrix
WITH wide AS (
    SELECT * FROM warehouse_feature_matrix
    UNION ALL BY NAME
    SELECT sku, views_qty, cart_qty FROM click_feature_matrix WHERE event_date = DATE '2024-06-30'
)
SELECT DISTINCT feature_name, sku, feature_value
FROM (SELECT sku, COLUMNS(* EXCLUDE sku)::DOUBLE FROM wide)
UNPIVOT (feature_value FOR feature_name IN (COLUMNS(* EXCLUDE sku)))
