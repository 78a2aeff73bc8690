SELECT id AS call_id, timezone('America/Chicago', timezone('UTC', created_at))::DATE AS call_date,
       count(*) AS copies,
       CASE
           WHEN coalesce(call_type, 0) NOT IN (1, 2) THEN 'bad_type'
           WHEN call_result IS NULL THEN 'no_result'
           WHEN call_result = 1 THEN 'discarded'
           WHEN line_type IN ('lead', 'contact') THEN 'kept'
           ELSE 'other_line'
       END AS verdict
FROM v_call_logs
GROUP BY ALL
