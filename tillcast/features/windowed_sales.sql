-- Each sale on every date in one of whose windows it lies, for a span of one day.
-- uses: history_dates, sale_events
SELECT
    snapshot_date,
    item_id,
    loaded_at,
    if(event_time BETWEEN snapshot_date AND snapshot_date + 1, qty, NULL) AS sales,
    if(event_time BETWEEN snapshot_date - 2 AND snapshot_date - 1, qty, NULL) AS sales_n,
    if(event_time BETWEEN snapshot_date - 3 AND snapshot_date - 1, qty, NULL) AS sales_2n,
    if(event_time BETWEEN snapshot_date - 4 AND snapshot_date - 1, qty, NULL) AS sales_3n,
    if(event_time BETWEEN snapshot_date - 5 AND snapshot_date - 1, qty, NULL) AS sales_4n
FROM sale_events
JOIN history_dates ON event_time BETWEEN snapshot_date - 5 AND snapshot_date + 1
WHERE event_time <= snapshot_date - 1 OR event_time >= snapshot_date
