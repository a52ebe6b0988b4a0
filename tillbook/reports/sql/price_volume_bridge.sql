WITH items AS (
    SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month_start, [item_name] AS item,
           sum(item_quantity) AS q, (100 * sum(item_gross_amount))::HUGEINT AS g,
           sum(addon_amount) AS addon, sum(discount_amount) AS discount, sum(net_revenue) AS net
    FROM exact_lines
    GROUP BY ALL
), paired AS (
    SELECT restaurant_id, month_start, earlier.q AS q0, earlier.g AS g0, later.q AS q1, later.g AS g1,
           sign(q1 - q0) * ((2 * abs(q1 - q0) * g0 + q0) // (2 * q0)) AS v,
           coalesce(later.addon, 0) - coalesce(earlier.addon, 0) AS more_addon,
           coalesce(earlier.discount, 0) - coalesce(later.discount, 0) AS less_discount,
           coalesce(later.net, 0) - coalesce(earlier.net, 0) AS more_net
    FROM (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM items) AS earlier
    FULL JOIN items AS later USING (restaurant_id, month_start, item)
)
SELECT restaurant_id, month_start, coalesce(sum(g1 - g0 - v), 0) / 100 AS price_effect,
       coalesce(sum(v), 0) / 100 AS volume_effect,
       coalesce(sum(coalesce(g1, -g0)) FILTER (v IS NULL), 0) / 100 AS range_effect,
       sum(more_addon)::DOUBLE AS addon_effect, sum(less_discount)::DOUBLE AS discount_effect,
       sum(more_net)::DOUBLE AS net_change
FROM paired
GROUP BY ALL
HAVING count(q0) > 0 AND count(q1) > 0
