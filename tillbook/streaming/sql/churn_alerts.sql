SELECT user_id, order_date + 46 AS alert_date, order_date AS last_order_date,
       lead(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS returned_on
FROM (SELECT DISTINCT user_id, order_date FROM order_headers)
QUALIFY alert_date <= max(order_date) OVER () AND (returned_on IS NULL OR returned_on > alert_date)
