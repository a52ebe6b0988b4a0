WITH judged AS (
    SELECT _reject_reason,
           CASE WHEN item_price >= 0 AND item_quantity > 0 THEN item_price::DECIMAL(28, 2) * item_quantity END AS gross,
           lineitem_id IS NULL OR row_number() OVER (
               PARTITION BY lineitem_id
               ORDER BY _reject_reason <> '', app_name NULLS FIRST, restaurant_id NULLS FIRST,
                        creation_time_utc NULLS FIRST, order_id NULLS FIRST, user_id NULLS FIRST,
                        printed_card_number NULLS FIRST, is_loyalty, currency, item_category, item_name NULLS FIRST,
                        item_price NULLS FIRST, item_quantity NULLS FIRST) = 1 AS lost
    FROM typed_order_items
)
SELECT _reject_reason AS reject_reasons, len(string_split(_reject_reason, '; '))::INTEGER AS reason_count,
       count(*) AS rejected_rows, count(*) FILTER (lost) AS lost_lines, count(gross) FILTER (lost) AS valued_lines,
       coalesce(sum(gross) FILTER (lost), 0)::DOUBLE AS lost_item_gross
FROM judged
WHERE _reject_reason <> ''
GROUP BY ALL
