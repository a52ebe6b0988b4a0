WITH months AS (
    SELECT restaurant_id, item_category, date_trunc('month', order_date)::DATE AS month_start,
           sum(net_revenue)::DOUBLE AS net_revenue, sum(item_quantity)::BIGINT AS items_sold
    FROM exact_lines
    GROUP BY ALL
), month_later AS (
    SELECT restaurant_id, item_category, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           net_revenue AS previous_month_revenue
    FROM months
), year_later AS (
    SELECT restaurant_id, item_category, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
           net_revenue AS previous_year_revenue
    FROM months
)
SELECT *
FROM months
LEFT JOIN month_later USING (restaurant_id, item_category, month_start)
LEFT JOIN year_later USING (restaurant_id, item_category, month_start)
