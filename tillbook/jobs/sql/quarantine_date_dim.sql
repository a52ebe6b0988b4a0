SELECT * FROM typed_calendar WHERE _reject_reason <> ''
