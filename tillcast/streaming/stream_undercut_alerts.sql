-- uses: effective_settings
SELECT DISTINCT
    seen.item_id, price_time, price, web_price, (web_price - price) / web_price AS price_gap
FROM competitor_price AS seen
ASOF JOIN effective_settings AS setting ON seen.item_id = setting.item_id AND price_time >= moment
WHERE price > 0 AND web_price - price > 1e-6
