WITH cells AS (
    SELECT 'order_items' AS table_name, unnest(['is_loyalty', 'currency', 'item_category']) AS column_name,
           trim(unnest([is_loyalty, currency, item_category]), ' ') AS cell
    FROM order_items
    UNION ALL
    SELECT 'order_item_options', unnest(['option_group_name', 'option_quantity']),
           trim(unnest([option_group_name, option_quantity]), ' ')
    FROM order_item_options
    UNION ALL
    SELECT 'date_dim', unnest(['day_of_week', 'month', 'is_weekend', 'is_holiday']),
           trim(unnest([day_of_week, month, is_weekend, is_holiday]), ' ')
    FROM date_dim
), defaulted (table_name, column_name) AS (
    VALUES ('order_items', 'is_loyalty'), ('order_items', 'currency'), ('order_items', 'item_category'),
           ('order_item_options', 'option_group_name'), ('order_item_options', 'option_quantity'),
           ('date_dim', 'day_of_week'), ('date_dim', 'month'), ('date_dim', 'is_weekend'), ('date_dim', 'is_holiday')
)
SELECT table_name, column_name, count(cells.table_name) AS raw_rows,
       count(cells.table_name) FILTER (coalesce(cell, '') = '') AS blank_rows,
       count(*) FILTER (cell <> '' AND CASE
           WHEN starts_with(column_name, 'is_')
               THEN upper(cell) NOT IN ('TRUE', '1', 'YES', 'Y', 'FALSE', '0', 'NO', 'N')
           WHEN column_name = 'option_quantity'
               THEN NOT regexp_full_match(cell, '-?\d+') OR TRY_CAST(cell AS INTEGER) IS NULL
       END) AS malformed_rows
FROM defaulted
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
