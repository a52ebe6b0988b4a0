SELECT * FROM order_item_deltas
