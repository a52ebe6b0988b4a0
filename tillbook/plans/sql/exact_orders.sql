-- The order facts with money as decimals.
SELECT order_id, restaurant_id, user_id, app_name,
       bool_or(is_loyalty) OVER whole AS is_loyalty,
       currency,
       sum(gross_revenue) OVER whole AS gross_revenue,
       sum(discount_amount) OVER whole AS discount_amount,
       sum(net_revenue) OVER whole AS net_revenue,
       (sum(item_quantity) OVER whole)::BIGINT AS item_quantity,
       count(*) OVER whole AS lineitem_count,
       bool_or(has_discount) OVER whole AS has_discount,
       order_date
FROM exact_lines
WINDOW whole AS (PARTITION BY order_id)
QUALIFY lineitem_id = min(lineitem_id) OVER whole
