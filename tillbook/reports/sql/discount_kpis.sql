SELECT coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount,
       count(*) FILTER (has_discount) AS discounted_orders,
       count(*) FILTER (NOT has_discount) AS full_price_orders
FROM exact_orders
