-- The least valid row of each line in the export, or in each delivery.
SELECT * EXCLUDE (landed_on, _reject_reason), CAST(creation_time_utc AS DATE) AS order_date, landed_on
FROM typed_order_items
WHERE _reject_reason = ''
QUALIFY row_number() OVER (
    PARTITION BY lineitem_id, landed_on
    ORDER BY app_name NULLS FIRST, restaurant_id, creation_time_utc, order_id, user_id,
             printed_card_number NULLS FIRST, is_loyalty, currency, item_category, item_name NULLS FIRST,
             item_price, item_quantity) = 1
