SELECT * FROM merged_sales_trends_agg
