SELECT is_weekend, CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS label,
       sum(net_revenue)::DOUBLE AS net_revenue
FROM exact_lines
JOIN silver_date_dim ON date_key = order_date
GROUP BY ALL
