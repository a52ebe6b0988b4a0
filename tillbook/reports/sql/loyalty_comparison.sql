SELECT CASE WHEN is_loyalty THEN 'Loyalty Member' ELSE 'Non-Member' END AS segment, * EXCLUDE (is_loyalty)
FROM loyalty_impact_agg
