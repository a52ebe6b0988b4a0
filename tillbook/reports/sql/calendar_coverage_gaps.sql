WITH span AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM exact_lines
), runs AS (
    SELECT order_date, date_key, count(date_key) OVER (ORDER BY order_date) AS covered_so_far
    FROM span
    LEFT JOIN silver_date_dim ON date_key = order_date
)
SELECT min(order_date) AS gap_start, max(order_date) AS gap_end, count(DISTINCT order_date)::INTEGER AS gap_days,
       count(lineitem_id) AS line_count, coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue
FROM runs
LEFT JOIN exact_lines USING (order_date)
WHERE date_key IS NULL
GROUP BY covered_so_far
