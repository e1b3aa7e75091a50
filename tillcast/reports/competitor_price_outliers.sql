SELECT
    item_id,
    price_time,
    price,
    median_price,
    quote_count,
    if(price > median_price, 'high', 'low') AS outlier_side
FROM competitor_price
JOIN (
    SELECT item_id, median(price) AS median_price, count(*) AS quote_count
    FROM competitor_price
    WHERE price > 0
    GROUP BY item_id
) USING (item_id)
WHERE price > 0
    AND quote_count >= 5
    AND (price > 4 * median_price + 1e-6 OR price < median_price / 4 - 1e-6)
