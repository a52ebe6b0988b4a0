SELECT * EXCLUDE (landed_on) FROM typed_order_items WHERE _reject_reason <> ''
