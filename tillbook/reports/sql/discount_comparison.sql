SELECT CASE WHEN has_discount THEN 'Discounted' ELSE 'Full Price' END AS segment, * EXCLUDE (has_discount)
FROM discount_effectiveness_agg
