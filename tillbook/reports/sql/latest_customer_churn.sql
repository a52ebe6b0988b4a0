SELECT user_id, clv_to_date::DOUBLE AS clv_to_date, days_since_last_order, frequency_trailing,
       monetary_trailing::DOUBLE AS monetary_trailing, spend_change_pct, churn_risk, rfm_segment
FROM latest_customers
