SELECT order_id, order_date, lineitem_count, gross_revenue, discount_amount, net_revenue, has_discount
FROM fact_order
