WITH daily AS (
    SELECT restaurant_id, order_date, count(*) AS orders FROM order_headers GROUP BY ALL
), gaps AS (
    SELECT restaurant_id, order_date + 1 AS silent_from,
           coalesce(lead(order_date) OVER own - 1, max(order_date) OVER ()) AS silent_to,
           lead(order_date) OVER own IS NULL AS is_ongoing
    FROM daily
    WINDOW own AS (PARTITION BY restaurant_id ORDER BY order_date)
    QUALIFY silent_from <= silent_to
)
SELECT gaps.*,
       sum(orders) FILTER (daily.restaurant_id = gaps.restaurant_id) * sum(orders) FILTER (order_date >= silent_from)
           / sum(orders) FILTER (order_date < silent_from) AS expected_orders
FROM gaps
JOIN daily ON order_date BETWEEN silent_from - 56 AND silent_to
GROUP BY ALL
HAVING expected_orders >= 10
