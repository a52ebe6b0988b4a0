WITH versions AS (
    SELECT lineitem_id, landed_on, order_date, struct_pack(*COLUMNS(* EXCLUDE (landed_on))) AS content
    FROM (SELECT * FROM kept_order_items UNION ALL SELECT * FROM delivered_kept_order_items)
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY lineitem_id ORDER BY landed_on NULLS FIRST) AS previous FROM versions
), received AS (
    SELECT landed_on, count(*) AS raw_rows, count(*) FILTER (_reject_reason <> '') AS rejected_rows
    FROM delivered_typed_order_items
    GROUP BY landed_on
)
SELECT landed_on, raw_rows, rejected_rows, raw_rows - rejected_rows - count(lineitem_id) AS duplicate_rows,
       count(lineitem_id) FILTER (previous IS NULL) AS inserted_lines,
       count(previous) FILTER (previous IS DISTINCT FROM content) AS changed_lines,
       count(previous) FILTER (previous IS NOT DISTINCT FROM content) AS unchanged_lines,
       count(*) FILTER (previous IS NULL AND order_date < landed_on - 1) AS late_lines,
       min(order_date) AS oldest_order_date
FROM received
LEFT JOIN compared USING (landed_on)
GROUP BY landed_on, raw_rows, rejected_rows
