-- The price settings that have an item and a moment and were not corrected.
-- uses: web_price_history
SELECT * FROM web_price_history
WHERE item_id IS NOT NULL AND moment IS NOT NULL
QUALIFY history_id = max(history_id) OVER (PARTITION BY item_id, moment)
