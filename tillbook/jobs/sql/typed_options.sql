-- Options, typed and checked. Exported rows have no landed_on.
WITH trimmed AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (landed_on)), ' '), ''), landed_on
    FROM incoming_options
), typed AS (
    SELECT * REPLACE (
        coalesce(option_group_name, 'General') AS option_group_name,
        CASE WHEN regexp_full_match(option_price, '-?\d+(\.\d+)?')
             THEN TRY_CAST(option_price AS DECIMAL(10, 2)) END AS option_price,
        coalesce(CASE WHEN regexp_full_match(option_quantity, '-?\d+')
                      THEN TRY_CAST(option_quantity AS INTEGER) END, 1) AS option_quantity)
    FROM trimmed
)
SELECT *, concat_ws('; ',
    CASE WHEN order_id IS NULL THEN 'missing order_id' END,
    CASE WHEN lineitem_id IS NULL THEN 'missing lineitem_id' END,
    CASE WHEN option_name IS NULL THEN 'missing option_name' END,
    CASE WHEN option_price IS NULL THEN 'missing or non-numeric option_price' END,
    CASE WHEN option_quantity < 0 THEN 'negative option_quantity' END) AS _reject_reason
FROM typed
