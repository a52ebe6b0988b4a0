-- Every customer's orders and spend on every day from their first order to the last order of anyone.
WITH calendar AS (
    SELECT user_id,
           unnest(generate_series(min(order_date), (SELECT max(order_date) FROM exact_orders), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM exact_orders
    GROUP BY user_id
)
SELECT user_id, order_date AS snapshot_date, count(order_id) AS orders, coalesce(sum(net_revenue), 0) AS net
FROM calendar
LEFT JOIN exact_orders USING (user_id, order_date)
GROUP BY ALL
