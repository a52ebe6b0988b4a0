SELECT run_id, 'metrics' AS export_kind, "timestamp", 1::BIGINT AS record_count, completed_calls
FROM call_run_metrics
UNION ALL
SELECT run_id, 'calls', "timestamp", total_scheduled_calls, completed_calls
FROM call_run_metrics
WHERE total_scheduled_calls > 0
