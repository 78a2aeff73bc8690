-- uses: call_facts, call_legs, sale_attribution
SELECT date_trunc('month', f.call_created_at)::DATE AS call_month, agent_id, count(*) AS calls,
       sum(cc90)::BIGINT AS cc90s, count(client_id) AS closing_calls,
       rank() OVER (PARTITION BY call_month ORDER BY closing_calls DESC, cc90s DESC) AS month_rank
FROM call_facts f
JOIN (
    SELECT DISTINCT call_id,
           CASE
               WHEN call_type = 2 AND originator_type = 'User' THEN originator_id
               WHEN call_type = 1 AND dial_result = 2 THEN dialed_id
           END AS agent_id
    FROM call_legs
) USING (call_id)
LEFT JOIN sale_attribution USING (call_id)
WHERE agent_id NOT IN (1000, 1001) AND f.call_created_at IS NOT NULL
GROUP BY call_month, agent_id
