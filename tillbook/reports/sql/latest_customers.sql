SELECT * FROM exact_snapshot QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY user_id)
