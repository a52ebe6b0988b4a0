SELECT lineitem_id, count(*) AS copies, count(DISTINCT line) AS versions,
       min(item_price::DECIMAL(28, 2) * item_quantity)::DOUBLE AS min_item_gross,
       max(item_price::DECIMAL(28, 2) * item_quantity)::DOUBLE AS max_item_gross
FROM typed_order_items AS line
WHERE _reject_reason = ''
GROUP BY lineitem_id
HAVING count(*) > 1
