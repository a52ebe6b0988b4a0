SELECT organization, event_type, count(*) AS total_scheduled_calls,
       count(*) FILTER (status = 'completed') AS completed_calls,
       round_even(10000 * completed_calls / total_scheduled_calls, 0) / 100 AS completed_calls_percentage
FROM upsert_call_status
GROUP BY organization, event_type
