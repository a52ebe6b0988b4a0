WITH placed AS (
    SELECT restaurant_id, (1 + 4 * (revenue_rank - 1) // count(*) OVER ())::INTEGER AS revenue_quartile
    FROM location_performance_agg
)
SELECT revenue_quartile, count(DISTINCT restaurant_id) AS restaurants, sum(net_revenue)::DOUBLE AS net_revenue,
       count(DISTINCT (restaurant_id, order_date)) / restaurants AS trading_days,
       count(*) / count(DISTINCT (restaurant_id, order_date)) AS orders_per_day,
       count(*) / count(DISTINCT (restaurant_id, user_id)) AS orders_per_customer,
       avg(net_revenue)::DOUBLE AS order_value, avg(item_quantity) AS items_per_order,
       avg(has_discount::INTEGER) AS discounted_share, avg(is_loyalty::INTEGER) AS loyalty_share
FROM exact_orders
JOIN placed USING (restaurant_id)
GROUP BY revenue_quartile
