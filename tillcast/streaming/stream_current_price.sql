-- uses: effective_settings
SELECT item_id, history_id, moment, base_price, web_price, start_price
FROM effective_settings
WHERE moment <= TIMESTAMP '2024-07-01'
QUALIFY moment = max(moment) OVER (PARTITION BY item_id)
