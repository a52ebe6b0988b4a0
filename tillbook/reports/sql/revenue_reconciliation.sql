WITH by_line AS (
    SELECT order_date, sum(net_revenue) AS lined FROM exact_lines GROUP BY ALL
), by_mart AS (
    SELECT order_date, sum(net_revenue::DECIMAL(38, 2)) AS marted FROM sales_trends_agg GROUP BY ALL
), by_order AS (
    SELECT order_date, sum(net_revenue) AS ordered FROM exact_orders GROUP BY ALL
), by_snapshot AS (
    SELECT snapshot_date AS order_date,
           sum(clv_to_date) - coalesce(lag(sum(clv_to_date)) OVER (ORDER BY snapshot_date), 0) AS gained
    FROM exact_snapshot
    GROUP BY snapshot_date
)
SELECT order_date, lined::DOUBLE AS line_net, coalesce(marted, 0)::DOUBLE AS mart_net,
       coalesce(ordered, 0)::DOUBLE AS order_net, coalesce(gained, 0)::DOUBLE AS snapshot_gain,
       (lined - coalesce(ordered, 0))::DOUBLE AS shifted_net,
       lined = coalesce(marted, 0) AND coalesce(ordered, 0) = coalesce(gained, 0) AS balanced
FROM by_line
LEFT JOIN by_mart USING (order_date)
LEFT JOIN by_order USING (order_date)
LEFT JOIN by_snapshot USING (order_date)
