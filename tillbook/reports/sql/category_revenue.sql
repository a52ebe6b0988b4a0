SELECT item_category, sum(net_revenue)::DOUBLE AS net_revenue FROM exact_lines GROUP BY ALL ORDER BY 2 DESC
