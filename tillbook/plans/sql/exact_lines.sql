-- The line facts with money as decimals.
WITH amounts AS (
    SELECT order_id, lineitem_id,
           sum(greatest(option_price::DECIMAL(28, 2) * option_quantity, 0)) AS added,
           -sum(least(option_price::DECIMAL(28, 2) * option_quantity, 0)) AS deducted
    FROM silver_order_item_options
    GROUP BY ALL
)
SELECT line.*,
       item_price::DECIMAL(28, 2) * item_quantity AS item_gross_amount,
       coalesce(deducted, 0) AS discount_amount,
       coalesce(added, 0) AS addon_amount,
       item_gross_amount + addon_amount AS gross_revenue,
       gross_revenue - discount_amount AS net_revenue,
       discount_amount > 0 AS has_discount
FROM silver_order_items AS line
LEFT JOIN amounts USING (order_id, lineitem_id)
