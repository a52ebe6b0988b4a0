WITH redeemed AS (
    SELECT option_group_name, option_name, order_id, sum(option_quantity) AS units,
           -sum(option_price::DECIMAL(28, 2) * option_quantity) AS cost
    FROM silver_order_item_options
    JOIN silver_order_items USING (order_id, lineitem_id)
    WHERE option_price < 0 AND option_quantity > 0
    GROUP BY ALL
), with_orders AS (
    SELECT *, EXISTS (
        SELECT 1 FROM exact_orders AS later
        WHERE later.user_id = own.user_id AND later.order_date - own.order_date BETWEEN 1 AND 45) AS followed
    FROM redeemed
    JOIN exact_orders AS own USING (order_id)
)
SELECT option_group_name, option_name, sum(units)::BIGINT AS units, sum(cost)::DOUBLE AS discount_amount,
       count(*) AS order_count, count(DISTINCT user_id) AS customer_count,
       sum(net_revenue)::DOUBLE AS order_net_revenue, count(*) FILTER (followed) AS followed_orders
FROM with_orders
GROUP BY ALL
