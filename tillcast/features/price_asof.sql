-- uses: item_day_prices, sellable_items
SELECT DISTINCT snapshot_date, sku, base_price, web_price, start_price
FROM item_day_prices
JOIN sellable_items USING (item_id)
