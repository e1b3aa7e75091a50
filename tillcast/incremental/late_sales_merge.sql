-- uses: sellable_items, windowed_sales
WITH rebuilt AS (
    SELECT snapshot_date, sku, sum(COLUMNS('^sales'))::BIGINT
    FROM windowed_sales JOIN sellable_items USING (item_id)
    GROUP BY ALL
), first_build AS (
    SELECT snapshot_date, sku, sum(COLUMNS('^sales'))::BIGINT
    FROM windowed_sales JOIN sellable_items USING (item_id)
    WHERE loaded_at <= TIMESTAMP '2024-06-24'
    GROUP BY ALL
)
SELECT
    rebuilt.*,
    CASE
        WHEN first_build.sku IS NULL THEN 'inserted'
        WHEN rebuilt IS DISTINCT FROM first_build THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM rebuilt
LEFT JOIN first_build USING (snapshot_date, sku)
