-- uses: item_day_prices, sale_events
SELECT
    type_id,
    (10 * ceil(least(greatest(discount, 0), 100) / 10))::INTEGER AS discount_band,
    count(*) AS item_days,
    count(*) FILTER (sold > 0) AS selling_days,
    coalesce(sum(sold), 0)::BIGINT AS units,
    avg(coalesce(sold, 0)) AS units_per_item_day
FROM catalog_item
JOIN item_day_prices USING (item_id)
LEFT JOIN (
    SELECT item_id, event_time::DATE AS snapshot_date, sum(qty) AS sold
    FROM sale_events
    GROUP BY ALL
) USING (item_id, snapshot_date)
GROUP BY ALL
