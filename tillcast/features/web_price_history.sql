SELECT
    history_id,
    item_id,
    moment,
    if(item_discount > 0, item_discount, coalesce(virtual_discount, 0)) AS discount,
    base_price,
    CASE
        WHEN special_price > 0
        THEN special_price - discount_on_special_price * special_price * discount / 100
        ELSE price - price * discount / 100
    END AS web_price,
    price AS start_price
FROM item_history
