SELECT * FROM fact_customer_daily WHERE snapshot_date = (SELECT max(order_date) - 90 FROM exact_orders)
