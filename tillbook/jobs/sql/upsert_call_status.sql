SELECT event_id, organization, event_type, start_time, end_time, status, invitee_email,
       make_timestamp(min(epoch_us(fetched_at)) OVER (PARTITION BY event_id)) AS first_seen,
       make_timestamp(max(epoch_us(fetched_at)) OVER (PARTITION BY event_id)) AS last_seen
FROM call_log
JOIN scheduled_event_responses USING (response_id, run_id)
JOIN event_type_responses USING (run_id)
WHERE event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
