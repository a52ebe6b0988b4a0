SELECT user_id, snapshot_date, orders AS daily_order_count, net::DOUBLE AS daily_net_revenue
FROM customer_days
JOIN silver_date_dim ON date_key = snapshot_date
