-- uses: sku_day_panel
WITH weeks AS (
    SELECT first.sku, greatest(sum(day.units), 0)::BIGINT AS demand
    FROM sku_day_panel AS first
    JOIN sku_day_panel AS day
        ON day.sku = first.sku AND day.snapshot_date - first.snapshot_date BETWEEN 0 AND 6
    GROUP BY first.sku, first.snapshot_date
    HAVING count(*) = 7
), stock AS (
    SELECT sku, sum(greatest(free_qty, 0))::BIGINT AS free_stock FROM catalog_item GROUP BY sku
)
SELECT
    sku,
    free_stock,
    avg(demand) AS mean_demand,
    avg((demand > free_stock)::INT) AS stockout_share,
    quantile_disc(demand, 0.95) AS reorder_point,
    greatest(reorder_point - free_stock, 0) AS order_qty
FROM weeks JOIN stock USING (sku)
GROUP BY sku, free_stock
