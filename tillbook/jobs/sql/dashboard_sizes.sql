SELECT unnest(['segmentation', 'churn', 'discounts']) AS page, 'headlines' AS dataset, 1::BIGINT AS row_count
UNION ALL SELECT 'segmentation', 'sizes', count(*) FROM segment_and_tier_counts
UNION ALL SELECT 'segmentation', unnest(['frequency_spend_points', 'customers']), count(*) FROM dim_customer
UNION ALL SELECT 'churn', 'recency_histogram', count(*) FROM recency_histogram
UNION ALL SELECT 'churn', unnest(['recency_spend_points', 'customers']), count(*) FROM dim_customer
UNION ALL SELECT 'churn', 'reengagement', count(*) FROM reengagement_list
UNION ALL SELECT 'sales', 'detail', count(*) FROM sales_trends_agg
UNION ALL SELECT 'sales', 'monthly', count(*) FROM monthly_revenue
UNION ALL SELECT 'sales', 'categories', count(*) FROM category_revenue
UNION ALL SELECT 'sales', 'daily', count(*) FROM daily_revenue
UNION ALL SELECT 'sales', 'holiday_points', count(*) FROM holiday_revenue
UNION ALL SELECT 'sales', 'weekends', count(*) FROM weekend_revenue
UNION ALL SELECT 'loyalty', 'comparison', count(*) FROM loyalty_comparison
UNION ALL SELECT 'locations', unnest(['ranking', 'volume_size_points']), count(*) FROM dim_restaurant
UNION ALL SELECT 'discounts', 'gross_and_net', count(*) FROM discount_revenue_long
UNION ALL SELECT 'discounts', 'comparison', count(*) FROM discount_comparison
