WITH entries AS (
    SELECT run_id, organization, unnest(json_extract(TRY_CAST(body AS JSON), '$.collection[*].uri')) AS uri
    FROM event_type_responses
    WHERE status_code = 200
)
SELECT run_id, uri ->> '$' AS event_type, organization, count(*) AS times_listed
FROM entries
WHERE json_type(uri) = 'VARCHAR'
GROUP BY ALL
