-- uses: sale_events, sellable_items
SELECT event_time::DATE - days_back AS snapshot_date, sku, sum(qty)::BIGINT AS sales
FROM sale_events
JOIN sellable_items USING (item_id)
JOIN (VALUES (0), (1)) AS candidates(days_back)
    ON event_time <= (event_time::DATE - days_back + 1)::TIMESTAMP
GROUP BY ALL
