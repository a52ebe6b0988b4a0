WITH versions (table_name, is_final, row_key, content) AS (
    SELECT 'fact_order_item', false, json_array(lineitem_id), to_json(it)
    FROM fact_order_item AS it UNION ALL
    SELECT 'fact_order_item', true, json_array(lineitem_id), to_json(it)
    FROM merged_fact_order_item AS it UNION ALL
    SELECT 'fact_order', false, json_array(order_id), to_json(it)
    FROM fact_order AS it UNION ALL
    SELECT 'fact_order', true, json_array(order_id), to_json(it)
    FROM merged_fact_order AS it UNION ALL
    SELECT 'dim_customer', false, json_array(user_id), to_json(it)
    FROM dim_customer AS it UNION ALL
    SELECT 'dim_customer', true, json_array(user_id), to_json(it)
    FROM merged_dim_customer AS it UNION ALL
    SELECT 'dim_restaurant', false, json_array(restaurant_id), to_json(it)
    FROM dim_restaurant AS it UNION ALL
    SELECT 'dim_restaurant', true, json_array(restaurant_id), to_json(it)
    FROM merged_dim_restaurant AS it UNION ALL
    SELECT 'dim_date', false, json_array(date_key), to_json(it)
    FROM silver_date_dim AS it UNION ALL
    SELECT 'dim_date', true, json_array(date_key), to_json(it)
    FROM merged_silver_date_dim AS it UNION ALL
    SELECT 'fact_customer_daily', false, json_array(user_id, snapshot_date), to_json(it)
    FROM fact_customer_daily AS it UNION ALL
    SELECT 'fact_customer_daily', true, json_array(user_id, snapshot_date), to_json(it)
    FROM merged_fact_customer_daily AS it UNION ALL
    SELECT 'sales_trends_agg', false, json_array(order_date, restaurant_id, item_category), to_json(it)
    FROM sales_trends_agg AS it UNION ALL
    SELECT 'sales_trends_agg', true, json_array(order_date, restaurant_id, item_category), to_json(it)
    FROM merged_sales_trends_agg AS it UNION ALL
    SELECT 'loyalty_impact_agg', false, json_array(is_loyalty), to_json(it)
    FROM loyalty_impact_agg AS it UNION ALL
    SELECT 'loyalty_impact_agg', true, json_array(is_loyalty), to_json(it)
    FROM merged_loyalty_impact_agg AS it UNION ALL
    SELECT 'location_performance_agg', false, json_array(restaurant_id), to_json(it)
    FROM location_performance_agg AS it UNION ALL
    SELECT 'location_performance_agg', true, json_array(restaurant_id), to_json(it)
    FROM merged_location_performance_agg AS it UNION ALL
    SELECT 'discount_effectiveness_agg', false, json_array(has_discount), to_json(it)
    FROM discount_effectiveness_agg AS it UNION ALL
    SELECT 'discount_effectiveness_agg', true, json_array(has_discount), to_json(it)
    FROM merged_discount_effectiveness_agg AS it
), compared AS (
    SELECT table_name, any_value(content::VARCHAR) FILTER (NOT is_final) AS at_start,
           any_value(content::VARCHAR) FILTER (is_final) AS at_end
    FROM versions
    GROUP BY table_name, row_key
)
SELECT table_name, row_count, net_total, count(at_end) FILTER (at_start IS NULL) AS inserted_rows,
       count(*) FILTER (at_start <> at_end) AS updated_rows, count(at_start) FILTER (at_end IS NULL) AS deleted_rows
FROM merged_gold_control_totals
LEFT JOIN compared USING (table_name)
GROUP BY ALL
