WITH runs AS (
    SELECT *, max(snapshot_date) OVER () AS last_day,
           snapshot_date - (row_number() OVER same_grade)::INTEGER AS run
    FROM exact_snapshot
    WINDOW same_grade AS (PARTITION BY user_id, rfm_segment, clv_tier ORDER BY snapshot_date)
)
SELECT user_id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, rfm_segment, clv_tier,
       bool_or(snapshot_date = last_day) AS is_current
FROM runs
GROUP BY user_id, rfm_segment, clv_tier, run
