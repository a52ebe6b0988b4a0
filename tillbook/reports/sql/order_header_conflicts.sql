SELECT order_id, count(*) AS lineitem_count, count(DISTINCT order_date) AS date_values,
       count(DISTINCT restaurant_id) AS restaurant_values, count(DISTINCT user_id) AS user_values,
       count(DISTINCT [app_name]) AS app_values, count(DISTINCT currency) AS currency_values
FROM silver_order_items
GROUP BY order_id
HAVING greatest(date_values, restaurant_values, user_values, app_values, currency_values) > 1
