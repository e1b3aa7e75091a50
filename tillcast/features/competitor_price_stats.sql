-- uses: sellable_items, windowed_quotes
SELECT
    snapshot_date,
    sku,
    count(price) AS competitor_qty,
    min(price) AS min_competitor_price,
    avg(price) AS avg_competitor_price,
    max(price) AS max_competitor_price
FROM windowed_quotes
JOIN sellable_items USING (item_id)
GROUP BY ALL
