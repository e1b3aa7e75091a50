-- uses: sellable_items, sku_day_panel
WITH weekdays AS (
    SELECT type_id, day_of_week, count(*) AS sku_days, sum(units)::BIGINT AS units
    FROM sku_day_panel
    JOIN (SELECT sku, arg_min(type_id, item_id) AS type_id FROM sellable_items GROUP BY sku)
        USING (sku)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN sum(units) OVER whole > 0
        THEN (units / sku_days) / (sum(units) OVER whole / sum(sku_days) OVER whole)
    END AS demand_index
FROM weekdays
WINDOW whole AS (PARTITION BY type_id)
