WITH spellings AS (
    SELECT column_name, spelling, count(*) AS line_count, sum(net_revenue)::DOUBLE AS net_revenue
    FROM (SELECT unnest(['item_category', 'item_name']) AS column_name, unnest([item_category, item_name]) AS spelling,
                 net_revenue
          FROM exact_lines)
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, spelling,
       first(spelling) OVER (
           PARTITION BY column_name, lower(nfc_normalize(trim(regexp_replace(spelling, '[\s\xA0]+', ' ', 'g'))))
           ORDER BY line_count DESC, spelling) AS usual_spelling,
       line_count, net_revenue
FROM spellings
QUALIFY spelling <> usual_spelling
