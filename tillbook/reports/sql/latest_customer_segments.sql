SELECT user_id, clv_to_date::DOUBLE AS clv_to_date, clv_tier, frequency_trailing,
       monetary_trailing::DOUBLE AS monetary_trailing, recency_score, frequency_score, rfm_segment,
       days_since_last_order
FROM latest_customers
ORDER BY clv_to_date DESC
