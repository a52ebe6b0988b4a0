SELECT restaurant_id, item_name, sum(net_revenue)::DOUBLE AS net_revenue, sum(item_quantity)::BIGINT AS items_sold,
       count(DISTINCT order_id) AS order_count,
       (rank() OVER (PARTITION BY restaurant_id ORDER BY sum(net_revenue) DESC))::INTEGER AS revenue_rank
FROM exact_lines
WHERE item_name IS NOT NULL
GROUP BY restaurant_id, item_name
QUALIFY revenue_rank <= 5
