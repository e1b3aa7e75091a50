-- uses: click_feature_matrix, history_dates
SELECT
    snapshot_date,
    sku,
    sum(views_qty) FILTER (event_date >= snapshot_date - 8)::BIGINT AS views_n,
    sum(views_qty) FILTER (event_date >= snapshot_date - 15)::BIGINT AS views_2n,
    sum(views_qty) FILTER (event_date >= snapshot_date - 22)::BIGINT AS views_3n,
    sum(views_qty)::BIGINT AS views_4n,
    sum(cart_qty) FILTER (event_date >= snapshot_date - 8)::BIGINT AS carts_n,
    sum(cart_qty) FILTER (event_date >= snapshot_date - 15)::BIGINT AS carts_2n,
    sum(cart_qty) FILTER (event_date >= snapshot_date - 22)::BIGINT AS carts_3n,
    sum(cart_qty)::BIGINT AS carts_4n
FROM click_feature_matrix
JOIN history_dates ON event_date BETWEEN snapshot_date - 29 AND snapshot_date - 2
GROUP BY ALL
