WITH grid AS (
    SELECT restaurant_id,
           unnest(generate_series(min(order_date), (SELECT max(order_date) FROM order_headers), INTERVAL 1 DAY))::DATE
               AS snapshot_date
    FROM order_headers
    GROUP BY restaurant_id
)
SELECT grid.restaurant_id, snapshot_date, count(order_id) AS trailing_orders,
       count(DISTINCT user_id) AS approx_customers
FROM grid
LEFT JOIN order_headers AS placed
       ON placed.restaurant_id = grid.restaurant_id AND order_date BETWEEN snapshot_date - 180 AND snapshot_date
GROUP BY ALL
