SELECT user_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS lifetime_order_count, sum(net_revenue)::DOUBLE AS lifetime_net_revenue,
       bool_or(is_loyalty) AS is_loyalty_member
FROM exact_orders
GROUP BY user_id
