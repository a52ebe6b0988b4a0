WITH metrics (metric) AS (
    VALUES ('days_since_last_order'), ('mean_gap_days'), ('spend_change_pct'), ('frequency_trailing'),
           ('monetary_trailing')
), observed AS (
    UNPIVOT (
        SELECT churn_risk, customer.days_since_last_order::DOUBLE AS days_since_last_order, mean_gap_days,
               spend_change_pct, frequency_trailing::DOUBLE AS frequency_trailing,
               monetary_trailing::DOUBLE AS monetary_trailing
        FROM latest_customers AS customer
        JOIN customer_order_intervals USING (user_id)
    ) ON COLUMNS(* EXCLUDE (churn_risk)) INTO NAME metric VALUE reading
)
SELECT metric, count(reading) AS customers, avg(reading) FILTER (churn_risk) AS mean_at_risk,
       avg(reading) FILTER (NOT churn_risk) AS mean_not_at_risk,
       CASE WHEN count(DISTINCT reading) > 1 AND count(DISTINCT churn_risk) > 1
            THEN corr(reading, churn_risk::INTEGER) END AS correlation
FROM metrics
LEFT JOIN observed USING (metric)
GROUP BY metric
