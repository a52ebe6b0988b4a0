SELECT segment, 'gross_revenue' AS metric, gross_revenue AS amount FROM discount_comparison
UNION ALL
SELECT segment, 'net_revenue', net_revenue FROM discount_comparison
