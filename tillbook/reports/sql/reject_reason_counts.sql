WITH checks AS (
    SELECT 'order_items' AS table_name, unnest([
        'missing order_id', 'missing lineitem_id', 'missing user_id', 'missing restaurant_id',
        'invalid or missing creation_time_utc', 'missing or non-numeric item_price', 'negative item_price',
        'missing or non-integer item_quantity', 'non-positive item_quantity']) AS reason
    UNION ALL
    SELECT 'order_item_options', unnest([
        'missing order_id', 'missing lineitem_id', 'missing option_name', 'missing or non-numeric option_price',
        'negative option_quantity'])
    UNION ALL
    SELECT 'date_dim', unnest([
        'invalid or missing date_key', 'missing or non-integer year', 'missing or non-integer week',
        'week out of range 1-53'])
), rejects AS (
    SELECT 'order_items' AS table_name, _reject_reason FROM quarantine_order_items
    UNION ALL
    SELECT 'order_item_options', _reject_reason FROM quarantine_order_item_options
    UNION ALL
    SELECT 'date_dim', _reject_reason FROM quarantine_date_dim
)
SELECT table_name, reason, count(_reject_reason) AS failed_rows,
       count(*) FILTER (_reject_reason = reason) AS sole_reason_rows
FROM checks
LEFT JOIN (SELECT *, unnest(string_split(_reject_reason, '; ')) AS reason FROM rejects) USING (table_name, reason)
GROUP BY table_name, reason
