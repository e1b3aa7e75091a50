-- uses: sku_units
SELECT
    sku,
    units,
    row_number() OVER ranking AS sales_rank,
    sum(units) OVER ranking / sum(units) OVER () AS cumulative_share,
    CASE
        WHEN 100 * (sum(units) OVER ranking - units) < 80 * sum(units) OVER () THEN 'A'
        WHEN 100 * (sum(units) OVER ranking - units) < 95 * sum(units) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM sku_units
WINDOW ranking AS (ORDER BY units DESC, sku)
