-- uses: category_listings, sku_day_panel
WITH members AS (
    SELECT nav_category_id, sku, web_price
    FROM category_listings
    JOIN sku_day_panel USING (sku)
    WHERE snapshot_date = DATE '2024-06-30' AND web_price > 0
)
SELECT
    own.*,
    count(peer.sku) AS peer_count,
    count(*) FILTER (own.web_price - peer.web_price > 1e-6) AS cheaper_peers,
    avg(peer.web_price) AS peer_mean_price,
    min(peer.web_price) AS peer_min_price
FROM members AS own
LEFT JOIN members AS peer ON own.nav_category_id = peer.nav_category_id AND own.sku <> peer.sku
GROUP BY ALL
