-- uses: effective_settings, sale_events
SELECT
    event_id,
    sale.item_id,
    event_time,
    qty,
    history_id,
    web_price,
    qty * web_price AS revenue,
    qty * (web_price - base_price) AS margin
FROM (SELECT DISTINCT * FROM sale_events) AS sale
ASOF LEFT JOIN effective_settings AS setting
    ON sale.item_id = setting.item_id AND event_time >= moment
