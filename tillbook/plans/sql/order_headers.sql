SELECT order_id, restaurant_id, user_id, order_date
FROM silver_order_items
QUALIFY lineitem_id = min(lineitem_id) OVER (PARTITION BY order_id)
