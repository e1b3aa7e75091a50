-- Each quote on the one or two dates whose closed window holds it.
SELECT price_time::DATE - days_back AS snapshot_date, item_id, price
FROM competitor_price
JOIN (VALUES (0), (1)) AS candidates(days_back)
    ON price_time <= (price_time::DATE - days_back + 1)::TIMESTAMP
