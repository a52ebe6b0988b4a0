WITH flags AS (
    SELECT *, lag(churn_risk) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS day_before FROM exact_snapshot
)
SELECT snapshot_date, count(*) AS customers, count(*) FILTER (churn_risk) AS at_risk_customers,
       coalesce(sum(clv_to_date) FILTER (churn_risk), 0)::DOUBLE AS clv_at_risk,
       count(*) FILTER (churn_risk AND NOT day_before) AS newly_at_risk,
       count(*) FILTER (day_before AND NOT churn_risk) AS won_back
FROM flags
GROUP BY snapshot_date
