-- uses: effective_settings
WITH openers AS (
    SELECT * FROM effective_settings
    WINDOW item AS (PARTITION BY item_id ORDER BY moment)
    QUALIFY row_number() OVER item = 1
        OR abs(base_price - lag(base_price) OVER item) > 1e-6
        OR abs(web_price - lag(web_price) OVER item) > 1e-6
        OR abs(start_price - lag(start_price) OVER item) > 1e-6
        OR [base_price IS NULL, web_price IS NULL, start_price IS NULL]
            <> lag([base_price IS NULL, web_price IS NULL, start_price IS NULL]) OVER item
)
SELECT
    item_id,
    moment AS valid_from,
    lead(moment) OVER (PARTITION BY item_id ORDER BY moment) AS valid_to,
    base_price,
    web_price,
    start_price
FROM openers
