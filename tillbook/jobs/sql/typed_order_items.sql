-- Order lines, typed and checked. Exported rows have no landed_on.
WITH trimmed AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (landed_on)), ' '), ''), landed_on
    FROM incoming_order_items
), typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(creation_time_utc,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
             AND creation_time_utc NOT LIKE '0000%'
             THEN TRY_CAST(regexp_replace(creation_time_utc, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                  - to_minutes(CASE WHEN regexp_matches(creation_time_utc, '[+-]\d\d:\d\d$')
                                    THEN (creation_time_utc[-6] || '1')::INTEGER
                                         * (creation_time_utc[-5:-4]::INTEGER * 60 + creation_time_utc[-2:]::INTEGER)
                                    ELSE 0 END)
        END AS creation_time_utc,
        coalesce(upper(is_loyalty) IN ('TRUE', '1', 'YES', 'Y'), false) AS is_loyalty,
        coalesce(upper(currency), 'USD') AS currency,
        coalesce(item_category, 'Uncategorized') AS item_category,
        CASE WHEN regexp_full_match(item_price, '-?\d+(\.\d+)?')
             THEN TRY_CAST(item_price AS DECIMAL(10, 2)) END AS item_price,
        CASE WHEN regexp_full_match(item_quantity, '-?\d+')
             THEN TRY_CAST(item_quantity AS INTEGER) END AS item_quantity)
    FROM trimmed
)
SELECT *, concat_ws('; ',
    CASE WHEN order_id IS NULL THEN 'missing order_id' END,
    CASE WHEN lineitem_id IS NULL THEN 'missing lineitem_id' END,
    CASE WHEN user_id IS NULL THEN 'missing user_id' END,
    CASE WHEN restaurant_id IS NULL THEN 'missing restaurant_id' END,
    CASE WHEN creation_time_utc IS NULL THEN 'invalid or missing creation_time_utc' END,
    CASE WHEN item_price IS NULL THEN 'missing or non-numeric item_price' END,
    CASE WHEN item_price < 0 THEN 'negative item_price' END,
    CASE WHEN item_quantity IS NULL THEN 'missing or non-integer item_quantity' END,
    CASE WHEN item_quantity <= 0 THEN 'non-positive item_quantity' END) AS _reject_reason
FROM typed
