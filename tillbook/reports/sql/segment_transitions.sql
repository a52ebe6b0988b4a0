SELECT later.snapshot_date AS month_end, coalesce(earlier.rfm_segment, 'Absent') AS from_segment,
       later.rfm_segment AS to_segment, count(*) AS customers, sum(later.clv_to_date)::DOUBLE AS total_clv
FROM exact_snapshot AS later
LEFT JOIN exact_snapshot AS earlier
       ON earlier.user_id = later.user_id
      AND earlier.snapshot_date = date_trunc('month', later.snapshot_date)::DATE - 1
WHERE later.snapshot_date = last_day(later.snapshot_date)
GROUP BY ALL
