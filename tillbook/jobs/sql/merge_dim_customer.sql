SELECT later.*,
       CASE WHEN earlier.user_id IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM merged_dim_customer AS later
LEFT JOIN dim_customer AS earlier ON earlier.user_id = later.user_id
