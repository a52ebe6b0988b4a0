SELECT * REPLACE (clv_to_date::DOUBLE AS clv_to_date, monetary_trailing::DOUBLE AS monetary_trailing)
FROM exact_snapshot
