SELECT * EXCLUDE (landed_on) FROM kept_options
