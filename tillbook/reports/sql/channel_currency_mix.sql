SELECT date_trunc('month', order_date)::DATE AS month_start, app_name, currency, count(*) AS order_count,
       count(DISTINCT user_id) AS customer_count, count(*) FILTER (is_loyalty) AS loyalty_orders,
       count(*) FILTER (has_discount) AS discounted_orders, sum(net_revenue)::DOUBLE AS net_revenue
FROM exact_orders
GROUP BY ALL
