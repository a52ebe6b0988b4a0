SELECT * EXCLUDE (_reject_reason)
FROM typed_calendar
WHERE _reject_reason = ''
QUALIFY row_number() OVER (
    PARTITION BY date_key
    ORDER BY day_of_week, week, month, year, is_weekend, is_holiday, holiday_name NULLS FIRST) = 1
