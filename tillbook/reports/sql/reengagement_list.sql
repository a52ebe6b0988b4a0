SELECT user_id, clv_to_date::DOUBLE AS clv_to_date, days_since_last_order, spend_change_pct,
       rank() OVER (ORDER BY clv_to_date DESC) AS priority
FROM latest_customers
WHERE churn_risk
ORDER BY priority
