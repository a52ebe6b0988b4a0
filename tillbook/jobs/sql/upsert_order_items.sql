SELECT *
FROM (SELECT * FROM kept_order_items UNION ALL SELECT * FROM delivered_kept_order_items)
QUALIFY row_number() OVER (PARTITION BY lineitem_id ORDER BY landed_on DESC NULLS LAST) = 1
