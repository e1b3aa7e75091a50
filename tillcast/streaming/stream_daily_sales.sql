-- uses: sale_events
SELECT
    event_time::DATE AS sale_date,
    sku,
    count(*) AS sale_count,
    coalesce(sum(qty), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM sale_events)
JOIN catalog_item USING (item_id)
WHERE event_time IS NOT NULL AND sku IS NOT NULL
GROUP BY ALL
