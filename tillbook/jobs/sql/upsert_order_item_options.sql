SELECT *
FROM (SELECT * FROM kept_options UNION ALL SELECT * FROM delivered_kept_options)
QUALIFY row_number() OVER (
    PARTITION BY order_id, lineitem_id, option_group_name, option_name ORDER BY landed_on DESC NULLS LAST) = 1
