"""Restaurant order analytics on Spark: data cleansing, a star schema, customer scoring and reporting."""
