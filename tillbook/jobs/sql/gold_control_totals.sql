SELECT 'fact_order_item' AS table_name, count(*) AS row_count, count(DISTINCT order_date) AS partition_count,
       coalesce(sum(net_revenue), 0)::DOUBLE AS net_total
FROM exact_lines
UNION ALL
SELECT 'fact_order', count(*), count(DISTINCT order_date), coalesce(sum(net_revenue), 0) FROM exact_orders
UNION ALL
SELECT 'dim_customer', count(*), 0, coalesce(sum(lifetime_net_revenue::DECIMAL(38, 2)), 0) FROM dim_customer
UNION ALL
SELECT 'dim_restaurant', count(*), 0, NULL FROM dim_restaurant
UNION ALL
SELECT 'dim_date', count(*), 0, NULL FROM silver_date_dim
UNION ALL
SELECT 'fact_customer_daily', count(*), count(DISTINCT snapshot_date),
       (SELECT coalesce(sum(clv_to_date), 0) FROM latest_customers)
FROM exact_snapshot
UNION ALL
SELECT 'sales_trends_agg', count(*), count(DISTINCT order_date), coalesce(sum(net_revenue::DECIMAL(38, 2)), 0)
FROM sales_trends_agg
UNION ALL
SELECT 'loyalty_impact_agg', count(*), 0, coalesce(sum(total_net_revenue::DECIMAL(38, 2)), 0)
FROM loyalty_impact_agg
UNION ALL
SELECT 'location_performance_agg', count(*), 0, coalesce(sum(total_net_revenue::DECIMAL(38, 2)), 0)
FROM location_performance_agg
UNION ALL
SELECT 'discount_effectiveness_agg', count(*), 0, coalesce(sum(net_revenue::DECIMAL(38, 2)), 0)
FROM discount_effectiveness_agg
