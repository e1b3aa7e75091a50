-- uses: history_dates, sale_events, sellable_items
SELECT
    snapshot_date,
    sku,
    sum(qty) FILTER (event_time >= snapshot_date - 8)::BIGINT AS sales_n,
    sum(qty) FILTER (event_time >= snapshot_date - 15)::BIGINT AS sales_2n,
    sum(qty) FILTER (event_time >= snapshot_date - 22)::BIGINT AS sales_3n,
    sum(qty)::BIGINT AS sales_4n
FROM sale_events
JOIN sellable_items USING (item_id)
JOIN history_dates ON event_time BETWEEN snapshot_date - 29 AND snapshot_date - 1
GROUP BY ALL
