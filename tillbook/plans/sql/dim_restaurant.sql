SELECT restaurant_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS lifetime_order_count
FROM order_headers
GROUP BY restaurant_id
