-- Each tracker row with the verdict on its object, and its SKU if it has one.
SELECT
    *,
    CASE
        WHEN coalesce(bare, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(bare, '[+-]?[0-9]+') THEN 'not_integer'
        WHEN try_cast(bare AS BIGINT) < 9223372036854775807 THEN 'ok'
        ELSE 'out_of_range'
    END AS key_status,
    if(key_status = 'ok', try_cast(bare AS BIGINT), NULL) AS sku
FROM (SELECT *, trim(action_object, ' ' || chr(9) || chr(10) || chr(13)) AS bare FROM click_event)
