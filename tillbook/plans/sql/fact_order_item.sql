SELECT order_id, lineitem_id, creation_time_utc, restaurant_id, user_id, app_name, is_loyalty, currency,
       item_category, item_name, item_price::DOUBLE AS item_price, item_quantity,
       COLUMNS('_amount$|_revenue$')::DOUBLE, has_discount, order_date
FROM exact_lines
