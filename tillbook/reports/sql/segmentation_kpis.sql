SELECT count(DISTINCT user_id) AS customers, count(*) FILTER (rfm_segment = 'VIP') AS vip_customers,
       avg(clv_to_date)::DOUBLE AS avg_clv
FROM latest_customers
