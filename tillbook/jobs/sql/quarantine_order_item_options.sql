SELECT * EXCLUDE (landed_on) FROM typed_options WHERE _reject_reason <> ''
