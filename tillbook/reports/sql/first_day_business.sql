SELECT day_of_week, is_loyalty_member, count(*) AS order_count,
       count(*) FILTER (order_date = first_order_date) AS first_day_orders,
       count(DISTINCT user_id) AS customer_count, sum(net_revenue)::DOUBLE AS net_revenue
FROM exact_orders
JOIN dim_customer USING (user_id)
LEFT JOIN silver_date_dim ON date_key = order_date
GROUP BY ALL
