WITH aged AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month,
           max(order_date) OVER () AS last_day
    FROM exact_orders
), grid AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, max(last_day))))::INTEGER AS month_offset
    FROM aged
    GROUP BY cohort_month
), months AS (
    SELECT grid.cohort_month, month_offset, cohort_size, count(DISTINCT user_id) AS active_customers,
           coalesce(sum(net_revenue), 0) AS net
    FROM grid
    LEFT JOIN aged
           ON aged.cohort_month = grid.cohort_month AND date_diff('month', aged.cohort_month, order_date) = month_offset
    GROUP BY ALL
)
SELECT * EXCLUDE (net), net::DOUBLE AS net_revenue,
       (sum(net) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DOUBLE / cohort_size AS clv_per_customer
FROM months
