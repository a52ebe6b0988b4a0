WITH idle AS (
    SELECT days_since_last_order AS days, max(days_since_last_order) OVER () // 40 + 1 AS width
    FROM customer_order_intervals
)
SELECT days // width * width AS bin_start, days // width * width + width - 1 AS bin_end, days > 45 AS churn_risk,
       count(*) AS customers
FROM idle
GROUP BY ALL
