SELECT rfm_segment, is_loyalty_member, count(*) AS customers, sum(clv_to_date)::DOUBLE AS total_clv,
       avg(frequency_trailing) AS avg_frequency, avg(monetary_trailing)::DOUBLE AS avg_monetary,
       avg(days_since_last_order) AS avg_days_idle, count(*) FILTER (churn_risk) AS at_risk_customers
FROM latest_customers
JOIN dim_customer USING (user_id)
GROUP BY ALL
