WITH responses AS (
    SELECT 'listing' AS kind, run_id, NULL::BIGINT AS response_id, status_code, body FROM event_type_responses
    UNION ALL
    SELECT 'calls', run_id, response_id, status_code, body FROM scheduled_event_responses
)
SELECT kind, run_id, response_id,
       CASE WHEN status_code <> 200 THEN 'status ' || status_code
            WHEN body IS NULL THEN 'no body'
            WHEN json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed body'
            WHEN json_type(TRY_CAST(body AS JSON), '$.collection') IS DISTINCT FROM 'ARRAY' THEN 'no collection'
       END AS problem
FROM responses
WHERE problem IS NOT NULL
