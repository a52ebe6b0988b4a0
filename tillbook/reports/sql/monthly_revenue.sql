SELECT year, month, month(min(order_date))::INTEGER AS month_no, sum(net_revenue)::DOUBLE AS net_revenue
FROM exact_lines
JOIN silver_date_dim ON date_key = order_date
GROUP BY year, month
