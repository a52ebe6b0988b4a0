WITH members AS (
    SELECT user_id, min(order_date) FILTER (is_loyalty) AS joined_on
    FROM exact_orders
    GROUP BY user_id
    HAVING joined_on BETWEEN min(order_date) + 90 AND (SELECT max(order_date) - 90 FROM exact_orders)
)
SELECT user_id, joined_on,
       count(*) FILTER (joined_on - order_date BETWEEN 1 AND 90) AS orders_before,
       coalesce(sum(net_revenue) FILTER (joined_on - order_date BETWEEN 1 AND 90), 0)::DOUBLE AS net_before,
       count(*) FILTER (order_date - joined_on BETWEEN 1 AND 90) AS orders_after,
       coalesce(sum(net_revenue) FILTER (order_date - joined_on BETWEEN 1 AND 90), 0)::DOUBLE AS net_after
FROM members
JOIN exact_orders USING (user_id)
GROUP BY user_id, joined_on
