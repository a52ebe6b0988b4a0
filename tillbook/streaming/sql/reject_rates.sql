SELECT restaurant_id, app_name, count(*) AS raw_rows, count(*) FILTER (_reject_reason <> '') AS rejected_rows,
       count(*) - count(user_id) AS missing_user_rows, 100 * rejected_rows / raw_rows AS reject_pct
FROM typed_order_items
GROUP BY restaurant_id, app_name
