SELECT restaurant_id, date_trunc('hour', creation_time_utc) AS window_start, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, sum(item_quantity)::BIGINT AS items_sold,
       sum(item_price::DECIMAL(28, 2) * item_quantity)::DOUBLE AS item_gross_amount
FROM silver_order_items
GROUP BY ALL
