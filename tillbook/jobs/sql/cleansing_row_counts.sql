WITH counts (table_name, raw_rows, valid_rows, quarantined_rows) AS (
    VALUES ('order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM silver_order_items),
            (SELECT count(*) FROM quarantine_order_items)),
           ('order_item_options', (SELECT count(*) FROM order_item_options),
            (SELECT count(*) FROM silver_order_item_options), (SELECT count(*) FROM quarantine_order_item_options)),
           ('date_dim', (SELECT count(*) FROM date_dim), (SELECT count(*) FROM silver_date_dim),
            (SELECT count(*) FROM quarantine_date_dim))
)
SELECT *, raw_rows - valid_rows - quarantined_rows AS duplicate_rows FROM counts
