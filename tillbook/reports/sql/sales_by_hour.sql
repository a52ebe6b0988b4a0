SELECT restaurant_id, is_weekend, hour(creation_time_utc)::INTEGER AS order_hour,
       sum(net_revenue)::DOUBLE AS net_revenue, sum(item_quantity)::BIGINT AS items_sold,
       count(DISTINCT order_id) AS order_count
FROM exact_lines
LEFT JOIN silver_date_dim ON date_key = order_date
GROUP BY ALL
