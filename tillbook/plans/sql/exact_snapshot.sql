-- The customer snapshot by its definition, with sliding windows and ranks over all rows. Money is decimal.
WITH figures AS (
    SELECT user_id, snapshot_date,
           (sum(orders) OVER so_far)::BIGINT AS orders_to_date,
           sum(net) OVER so_far AS clv_to_date,
           (snapshot_date - max(CASE WHEN orders > 0 THEN snapshot_date END) OVER so_far)::INTEGER
               AS days_since_last_order,
           (sum(orders) OVER recent)::BIGINT AS frequency_trailing,
           sum(net) OVER recent AS monetary_trailing,
           (100 * sum(net) OVER earlier)::HUGEINT AS prior_cents
    FROM customer_days
    WINDOW so_far AS (PARTITION BY user_id ORDER BY snapshot_date),
           recent AS (PARTITION BY user_id ORDER BY snapshot_date ROWS 180 PRECEDING),
           earlier AS (PARTITION BY user_id ORDER BY snapshot_date ROWS BETWEEN 360 PRECEDING AND 181 PRECEDING)
), ranked AS (
    SELECT *,
           (100 * monetary_trailing)::HUGEINT - prior_cents AS gain_cents,
           percent_rank() OVER (PARTITION BY snapshot_date ORDER BY clv_to_date DESC) AS by_value,
           percent_rank() OVER (PARTITION BY snapshot_date ORDER BY days_since_last_order) AS by_recency,
           percent_rank() OVER (PARTITION BY snapshot_date ORDER BY frequency_trailing DESC) AS by_frequency
    FROM figures
)
SELECT user_id, orders_to_date, clv_to_date,
       CASE WHEN by_value <= 0.2 THEN 'High' WHEN by_value <= 0.8 THEN 'Medium' ELSE 'Low' END AS clv_tier,
       days_since_last_order, frequency_trailing, monetary_trailing,
       CASE WHEN prior_cents > 0
            THEN sign(gain_cents) * ((2000 * abs(gain_cents) + prior_cents) // (2 * prior_cents)) / 10
       END AS spend_change_pct,
       days_since_last_order > 45 AS churn_risk,
       CASE WHEN by_recency <= 0.2 THEN 'High' WHEN by_recency <= 0.8 THEN 'Medium' ELSE 'Low' END
           AS recency_score,
       CASE WHEN by_frequency <= 0.2 THEN 'High' WHEN by_frequency <= 0.8 THEN 'Medium' ELSE 'Low' END
           AS frequency_score,
       CASE WHEN greatest(by_value, by_recency, by_frequency) <= 0.2 THEN 'VIP'
            WHEN by_frequency > 0.8 AND by_recency <= 0.2 THEN 'New Customer'
            WHEN by_frequency > 0.8 AND by_recency > 0.8 THEN 'Churn Risk'
            ELSE 'Regular' END AS rfm_segment,
       snapshot_date
FROM ranked
