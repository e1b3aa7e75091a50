-- uses: keyed_clicks
SELECT sku, count(*) AS approx_views, sum(count(*)) OVER ()::BIGINT AS total_views
FROM keyed_clicks
WHERE sku IS NOT NULL AND page_view_id IS NOT NULL
GROUP BY sku
ORDER BY approx_views DESC, sku
LIMIT 100
