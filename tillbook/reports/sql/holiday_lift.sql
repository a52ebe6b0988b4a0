WITH daily AS (
    SELECT restaurant_id, order_date, sum(net_revenue) AS net FROM exact_lines GROUP BY ALL
), trading AS (
    SELECT restaurant_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM daily
    GROUP BY restaurant_id
), dated AS (
    SELECT restaurant_id, order_date, coalesce(net, 0) AS net, coalesce(is_holiday, false) AS is_holiday, holiday_name
    FROM trading
    LEFT JOIN daily USING (restaurant_id, order_date)
    LEFT JOIN silver_date_dim ON date_key = order_date
), compared AS (
    SELECT holiday.restaurant_id, holiday.order_date AS holiday_date, holiday.holiday_name,
           holiday.net::DOUBLE AS net_revenue, count(other.net)::INTEGER AS baseline_days,
           avg(other.net)::DOUBLE AS baseline_revenue
    FROM dated AS holiday
    LEFT JOIN dated AS other
           ON other.restaurant_id = holiday.restaurant_id AND NOT other.is_holiday
          AND abs(other.order_date - holiday.order_date) IN (7, 14, 21, 28)
    WHERE holiday.is_holiday
    GROUP BY ALL
)
SELECT *, CASE WHEN baseline_revenue > 0 THEN net_revenue / baseline_revenue END AS lift FROM compared
