-- uses: sku_day_panel
WITH days AS (
    SELECT
        sku,
        if(units > 0, units, NULL) AS sold,
        snapshot_date - max(if(units > 0, snapshot_date, NULL)) OVER earlier AS since_last_sale,
        snapshot_date - max(if(units > 0, snapshot_date, DATE '2024-04-30')) OVER so_far AS dry_days
    FROM sku_day_panel
    WINDOW
        so_far AS (PARTITION BY sku ORDER BY snapshot_date),
        earlier AS (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    sku,
    count(sold)::INTEGER AS selling_days,
    avg(since_last_sale) FILTER (sold > 0) AS mean_gap_days,
    avg(sold) AS mean_units,
    var_pop(sold) / avg(sold) ** 2 AS units_cv2,
    max(dry_days)::INTEGER AS longest_dry_days
FROM days
GROUP BY sku
