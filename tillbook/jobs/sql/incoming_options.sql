SELECT *, NULL::DATE AS landed_on FROM order_item_options
