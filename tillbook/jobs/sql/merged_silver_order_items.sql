SELECT * EXCLUDE (landed_on) FROM upsert_order_items
