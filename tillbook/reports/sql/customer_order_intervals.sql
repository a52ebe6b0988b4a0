WITH gaps AS (
    SELECT *, (order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date))::INTEGER AS gap,
           max(order_date) OVER () AS last_day
    FROM (SELECT DISTINCT user_id, order_date FROM order_headers)
)
SELECT user_id, count(*) AS order_days, avg(gap) AS mean_gap_days, median(gap::DOUBLE) AS median_gap_days,
       max(gap) AS max_gap_days, min(last_day - order_date)::INTEGER AS days_since_last_order
FROM gaps
GROUP BY user_id
