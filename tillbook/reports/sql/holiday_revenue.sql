SELECT * FROM daily_revenue WHERE is_holiday
