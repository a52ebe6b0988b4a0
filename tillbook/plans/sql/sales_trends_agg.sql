SELECT year, month, week, is_weekend, is_holiday, restaurant_id, item_category,
       sum(net_revenue)::DOUBLE AS net_revenue, sum(item_quantity)::BIGINT AS items_sold,
       count(DISTINCT order_id) AS order_count, order_date
FROM exact_lines
LEFT JOIN silver_date_dim ON date_key = order_date
GROUP BY ALL
