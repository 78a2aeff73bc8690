-- The sales calls in the log, each once.
SELECT DISTINCT *, timezone('America/Chicago', timezone('UTC', created_at)) AS local_time
FROM v_call_logs
WHERE call_type IN (1, 2) AND call_result <> 1 AND line_type IN ('lead', 'contact')
