-- uses: history_dates
WITH wanted AS (
    SELECT day, day IN (TIMESTAMP '2024-06-28', TIMESTAMP '2024-06-30') AS is_first
    FROM (SELECT snapshot_date::TIMESTAMP AS day FROM history_dates)
), needed AS (
    SELECT 'order_event' AS table_name, event_time::DATE AS row_date, (
        SELECT bool_or(is_first) FROM wanted
        WHERE event_time BETWEEN day AND day + INTERVAL 1 DAY
            OR event_time BETWEEN day - INTERVAL 5 DAY AND day - INTERVAL 1 DAY
    ) AS is_first
    FROM order_event WHERE action_code = 179832750000
    UNION ALL
    SELECT 'competitor_price', price_time::DATE, (
        SELECT bool_or(is_first) FROM wanted WHERE price_time BETWEEN day AND day + INTERVAL 1 DAY
    )
    FROM competitor_price
    UNION ALL
    SELECT 'click_event', event_date, is_first FROM click_event JOIN wanted ON event_date = day
    UNION ALL
    SELECT 'item_history', moment::DATE, bool_or(is_first)
    FROM (
        FROM item_history JOIN wanted ON moment <= day AND item_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY item_id, day ORDER BY moment DESC, history_id DESC
        ) = 1
    )
    GROUP BY history_id, moment
    UNION ALL SELECT 'catalog_item', NULL, true FROM catalog_item
    UNION ALL SELECT 'brand', NULL, true FROM brand
    UNION ALL SELECT 'item_type', NULL, true FROM item_type
    UNION ALL SELECT 'scoring_sku', NULL, true FROM scoring_sku
    UNION ALL SELECT 'nav_category', NULL, true FROM nav_category
)
SELECT table_name, row_date, count(*) FILTER (is_first) AS first_rows, count(*) AS row_count
FROM needed
WHERE is_first IS NOT NULL
GROUP BY ALL
