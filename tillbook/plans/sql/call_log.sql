WITH answers AS (
    SELECT response.run_id, response_id, json_extract(TRY_CAST(body AS JSON), '$.collection[*]') AS entries
    FROM scheduled_event_responses AS response
    JOIN call_event_types AS listed ON listed.run_id = response.run_id AND event_type = requested_type
    WHERE status_code = 200
), flat AS (
    SELECT run_id, response_id, generate_subscripts(entries, 1)::INTEGER AS position, unnest(entries) AS entry
    FROM answers
)
SELECT run_id, response_id, position,
       coalesce(entry ->> 'uri', '') AS event_id,
       coalesce(entry ->> 'event_type', '') AS event_type,
       coalesce(entry ->> 'start_time', '') AS start_time,
       coalesce(entry ->> 'end_time', '') AS end_time,
       coalesce(entry ->> 'status', 'N/A') AS status,
       coalesce(entry ->> '$.location.email', 'N/A') AS invitee_email
FROM flat
WHERE json_type(entry) = 'OBJECT'
