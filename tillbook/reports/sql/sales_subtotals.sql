SELECT month_start, restaurant_id, item_category, sum(net_revenue)::DOUBLE AS net_revenue,
       sum(item_quantity)::BIGINT AS items_sold, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS customer_count
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM exact_lines)
GROUP BY CUBE (month_start, restaurant_id, item_category)
HAVING count(*) > 0
