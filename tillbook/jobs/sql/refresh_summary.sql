SELECT max(order_date) AS as_of_date,
       count(*) AS order_count,
       coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue,
       count(DISTINCT user_id) AS customer_count,
       count(DISTINCT restaurant_id) AS restaurant_count,
       (SELECT count(*) FROM latest_customers WHERE rfm_segment = 'VIP') AS vip_customers,
       (SELECT count(*) FROM latest_customers WHERE churn_risk) AS at_risk_customers
FROM exact_orders
