WITH places AS (
    SELECT restaurant_id, (100 * sum(net_revenue))::HUGEINT AS cents, count(*) AS n,
           count(DISTINCT order_date) AS active_days, count(DISTINCT user_id) AS customer_count
    FROM exact_orders
    GROUP BY restaurant_id
)
SELECT restaurant_id, cents / 100 AS total_net_revenue, n AS order_count,
       sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS avg_order_value, active_days, customer_count,
       ((200 * n + active_days) // (2 * active_days)) / 100 AS avg_orders_per_day,
       (rank() OVER (ORDER BY cents DESC))::INTEGER AS revenue_rank
FROM places
