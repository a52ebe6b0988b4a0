WITH sides AS (
    SELECT is_loyalty, count(*) AS n, (100 * sum(net_revenue))::HUGEINT AS cents,
           count(DISTINCT user_id) AS customers, count(DISTINCT user_id) FILTER (own_orders > 1) AS repeating
    FROM (SELECT *, count(*) OVER (PARTITION BY is_loyalty, user_id) AS own_orders FROM exact_orders)
    GROUP BY is_loyalty
)
SELECT is_loyalty, n AS order_count, cents / 100 AS total_net_revenue,
       sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS avg_order_value,
       customers AS customer_count, repeating AS repeat_customer_count,
       ((200 * n + customers) // (2 * customers)) / 100 AS avg_orders_per_customer,
       ((2000 * repeating + customers) // (2 * customers)) / 10 AS repeat_customer_rate
FROM sides
