WITH seen AS (
    SELECT *, coalesce(landed_on, '-infinity'::DATE) AS batch,
           min(batch) FILTER (_reject_reason = '') OVER (PARTITION BY lineitem_id) AS mended_on
    FROM (SELECT * FROM typed_order_items UNION ALL SELECT * FROM delivered_typed_order_items)
    WHERE lineitem_id IS NOT NULL
)
SELECT lineitem_id, first(landed_on ORDER BY batch) AS opened_on, mended_on, count(*) AS rejected_rows,
       first(_reject_reason ORDER BY batch DESC, _reject_reason) AS reject_reason
FROM seen
WHERE _reject_reason <> '' AND (mended_on IS NULL OR batch < mended_on)
GROUP BY lineitem_id, mended_on
