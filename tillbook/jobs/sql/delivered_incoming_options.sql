SELECT * FROM order_option_deltas
