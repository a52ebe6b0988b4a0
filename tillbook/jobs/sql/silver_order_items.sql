SELECT * EXCLUDE (landed_on) FROM kept_order_items
