-- uses: price_interval_merge, sale_events
WITH changes AS (
    SELECT
        item_id,
        valid_from AS changed_at,
        lag(web_price) OVER (PARTITION BY item_id ORDER BY valid_from) AS old_price,
        web_price AS new_price
    FROM price_interval_merge
    QUALIFY old_price > 0 AND new_price > 0 AND abs(new_price - old_price) > 1e-6
        AND changed_at BETWEEN TIMESTAMP '2024-05-08' AND TIMESTAMP '2024-06-24'
), weeks AS (
    SELECT
        changes.*,
        coalesce(sum(qty) FILTER (
            event_time >= changed_at - INTERVAL 7 DAY AND event_time < changed_at
        ), 0)::BIGINT AS units_before,
        coalesce(sum(qty) FILTER (
            event_time >= changed_at AND event_time < changed_at + INTERVAL 7 DAY
        ), 0)::BIGINT AS units_after
    FROM changes
    LEFT JOIN sale_events USING (item_id)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN units_before >= 0 AND units_after >= 0 AND units_before + units_after > 0
        THEN ((units_after - units_before) / (units_after + units_before))
            / ((new_price - old_price) / (new_price + old_price))
    END AS arc_elasticity
FROM weeks
