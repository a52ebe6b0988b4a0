SELECT * REPLACE (gross_revenue::DOUBLE AS gross_revenue, discount_amount::DOUBLE AS discount_amount,
                  net_revenue::DOUBLE AS net_revenue)
FROM exact_orders
