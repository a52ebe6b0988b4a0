SELECT order_id, lineitem_id, option_group_name, option_name,
       (option_price::DECIMAL(28, 2) * option_quantity)::DOUBLE AS amount,
       CASE WHEN lineitem_id IN (SELECT lineitem_id FROM silver_order_items) THEN 'other_order'
            WHEN lineitem_id IN (SELECT trim(lineitem_id, ' ') FROM order_items) THEN 'line_rejected'
            ELSE 'line_unknown' END AS cause
FROM silver_order_item_options
ANTI JOIN silver_order_items USING (order_id, lineitem_id)
