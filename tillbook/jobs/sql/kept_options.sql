-- The least valid row of each option in the export, or in each delivery.
SELECT * EXCLUDE (_reject_reason)
FROM typed_options
WHERE _reject_reason = ''
QUALIFY row_number() OVER (
    PARTITION BY order_id, lineitem_id, option_group_name, option_name, landed_on
    ORDER BY option_price, option_quantity) = 1
