-- uses: feature_history
SELECT * EXCLUDE (snapshot_date, views_qty, cart_qty)
FROM feature_history
WHERE snapshot_date = DATE '2024-06-30'
