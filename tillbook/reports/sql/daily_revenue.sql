SELECT order_date, sum(net_revenue)::DOUBLE AS net_revenue, is_holiday
FROM exact_lines
LEFT JOIN silver_date_dim ON date_key = order_date
GROUP BY ALL
