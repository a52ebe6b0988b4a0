SELECT 'rfm_segment' AS dimension, rfm_segment AS label, count(*) AS customers FROM latest_customers GROUP BY ALL
UNION ALL
SELECT 'clv_tier', clv_tier, count(*) FROM latest_customers GROUP BY ALL
ORDER BY dimension, customers DESC
