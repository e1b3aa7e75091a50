-- uses: keyed_clicks
SELECT
    event_date,
    sku,
    count(page_view_id) AS views_qty,
    nullif(count(*) FILTER (action_type IN ('to_cart', 'increment')), 0) AS cart_qty
FROM keyed_clicks
WHERE sku IS NOT NULL
GROUP BY ALL
