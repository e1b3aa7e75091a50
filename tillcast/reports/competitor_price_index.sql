-- uses: category_listings, sku_day_panel
SELECT
    nav_category_id,
    date_trunc('week', snapshot_date)::DATE AS week_start,
    count(*) AS compared_days,
    count(DISTINCT sku) AS sku_count,
    count(*) FILTER (web_price - min_competitor_price > 1e-6) AS undercut_days,
    geomean(web_price / min_competitor_price) AS price_index
FROM sku_day_panel
JOIN category_listings USING (sku)
WHERE web_price > 0 AND min_competitor_price IS NOT NULL
GROUP BY 1, 2
