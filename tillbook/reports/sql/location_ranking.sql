SELECT * FROM location_performance_agg ORDER BY revenue_rank
