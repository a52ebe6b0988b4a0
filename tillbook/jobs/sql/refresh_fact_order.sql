SELECT later.*,
       CASE WHEN earlier.order_id IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM merged_fact_order AS later
LEFT JOIN fact_order AS earlier ON earlier.order_id = later.order_id
