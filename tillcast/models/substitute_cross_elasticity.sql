-- uses: sku_day_panel, co_viewed_substitutes
WITH priced AS (
    SELECT *, ln(web_price) - avg(ln(web_price)) OVER (PARTITION BY sku) AS move
    FROM sku_day_panel
    WHERE web_price > 0
), days AS (
    SELECT
        own.sku,
        own.move AS x,
        sum(other.move * similarity) / sum(similarity) AS z,
        ln(1 + own.units) AS y
    FROM priced AS own
    JOIN co_viewed_substitutes USING (sku)
    JOIN priced AS other ON other.sku = substitute_sku AND other.snapshot_date = own.snapshot_date
    WHERE own.units >= 0
    GROUP BY own.sku, own.snapshot_date, own.move, own.units
), sums AS (
    SELECT
        sku,
        count(*) AS day_count,
        day_count * var_pop(x) + 0.01 AS xx,
        day_count * var_pop(z) + 0.01 AS zz,
        day_count * covar_pop(x, z) AS xz,
        day_count * covar_pop(x, y) AS xy,
        day_count * covar_pop(z, y) AS zy
    FROM days
    GROUP BY sku
)
SELECT
    sku,
    day_count,
    (xy * zz - zy * xz) / (xx * zz - xz * xz) AS own_elasticity,
    (zy * xx - xy * xz) / (xx * zz - xz * xz) AS cross_elasticity
FROM sums
