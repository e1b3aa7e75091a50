-- uses: keyed_clicks
WITH links(table_name, column_name, copies, is_null, is_known) AS (
    SELECT 'catalog_item', 'brand_id', n, brand_id IS NULL, brand_id IN (SELECT brand_id FROM brand)
    FROM (SELECT *, count(*) AS n FROM catalog_item GROUP BY ALL)
    UNION ALL
    SELECT 'catalog_item', 'type_id', n, type_id IS NULL, type_id IN (SELECT type_id FROM item_type)
    FROM (SELECT *, count(*) AS n FROM catalog_item GROUP BY ALL)
    UNION ALL
    SELECT 'item_type', 'parent_type_id', n, parent_type_id IS NULL,
        parent_type_id IN (SELECT type_id FROM item_type)
    FROM (SELECT *, count(*) AS n FROM item_type GROUP BY ALL)
    UNION ALL
    SELECT 'order_event', 'item_id', n, item_id IS NULL,
        item_id IN (SELECT item_id FROM catalog_item)
    FROM (SELECT *, count(*) AS n FROM order_event GROUP BY ALL)
    UNION ALL
    SELECT 'item_history', 'item_id', n, item_id IS NULL,
        item_id IN (SELECT item_id FROM catalog_item)
    FROM (SELECT *, count(*) AS n FROM item_history GROUP BY ALL)
    UNION ALL
    SELECT 'competitor_price', 'item_id', n, item_id IS NULL,
        item_id IN (SELECT item_id FROM catalog_item)
    FROM (SELECT *, count(*) AS n FROM competitor_price GROUP BY ALL)
    UNION ALL
    SELECT 'nav_category', 'sku', n, sku IS NULL, sku IN (SELECT sku FROM catalog_item)
    FROM (SELECT *, count(*) AS n FROM nav_category GROUP BY ALL)
    UNION ALL
    SELECT 'scoring_sku', 'sku', n, sku IS NULL, sku IN (SELECT sku FROM catalog_item)
    FROM (SELECT *, count(*) AS n FROM scoring_sku GROUP BY ALL)
    UNION ALL
    SELECT 'click_event', 'action_object', n, action_object IS NULL,
        sku IN (SELECT sku FROM catalog_item)
    FROM (SELECT *, count(*) AS n FROM keyed_clicks GROUP BY ALL)
)
SELECT
    table_name,
    column_name,
    sum(copies)::BIGINT AS row_count,
    sum(copies - 1)::BIGINT AS repeated_rows,
    sum(if(is_null, copies, 0))::BIGINT AS null_rows,
    sum(if(is_null OR is_known, 0, copies))::BIGINT AS unknown_rows
FROM links
GROUP BY ALL
