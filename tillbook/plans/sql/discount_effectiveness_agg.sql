WITH sides AS (
    SELECT has_discount, count(*) AS n, sum(gross_revenue) AS gross, sum(discount_amount) AS discount,
           (100 * sum(net_revenue))::HUGEINT AS cents
    FROM exact_orders
    GROUP BY has_discount
)
SELECT has_discount, n AS order_count, gross::DOUBLE AS gross_revenue, discount::DOUBLE AS discount_amount,
       cents / 100 AS net_revenue, sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS avg_order_value
FROM sides
