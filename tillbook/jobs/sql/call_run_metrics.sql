WITH counts AS (
    SELECT run_id, strftime(make_timestamp(epoch_us(run_at)), '%Y-%m-%d_%H-%M-%S') AS "timestamp",
           count(response_id) AS total_scheduled_calls,
           count(*) FILTER (status = 'completed') AS completed_calls
    FROM event_type_responses
    LEFT JOIN call_log USING (run_id)
    GROUP BY ALL
)
SELECT *, coalesce(round_even(10000 * completed_calls / nullif(total_scheduled_calls, 0), 0) / 100, 0)
              AS completed_calls_percentage
FROM counts
