-- uses: sale_events
SELECT
    event_time::DATE - days_back::INTEGER AS window_start,
    item_id,
    count(*) AS sale_count,
    coalesce(sum(qty), 0)::BIGINT AS units
FROM sale_events, range(7) AS windows(days_back)
WHERE item_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
