-- The SKUs that have sold more than was taken back, with their net units.
-- uses: sale_events
SELECT sku, sum(qty)::BIGINT AS units
FROM sale_events
JOIN catalog_item USING (item_id)
WHERE sku IS NOT NULL
GROUP BY sku
HAVING units > 0
