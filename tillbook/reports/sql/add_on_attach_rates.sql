WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_category) AS category_lines FROM silver_order_items
)
SELECT item_category, option_group_name, option_name, count(*) AS line_count, sum(option_quantity)::BIGINT AS units,
       sum(option_price::DECIMAL(28, 2) * option_quantity)::DOUBLE AS addon_amount, category_lines,
       count(*) / category_lines AS attach_rate
FROM counted
JOIN silver_order_item_options USING (order_id, lineitem_id)
WHERE option_price > 0 AND option_quantity > 0
GROUP BY item_category, option_group_name, option_name, category_lines
