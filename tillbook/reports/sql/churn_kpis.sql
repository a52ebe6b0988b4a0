SELECT count(*) FILTER (churn_risk) AS at_risk_customers,
       round_even(1000 * count(*) FILTER (churn_risk) / nullif(count(*), 0), 0) / 10 AS at_risk_share_pct,
       coalesce(sum(clv_to_date) FILTER (churn_risk), 0)::DOUBLE AS clv_at_risk
FROM latest_customers
