-- uses: call_facts, dialer_classification, sale_attribution
SELECT date_trunc('week', f.call_created_at)::DATE AS week_start, auto_1_manual_2,
       count(*) AS calls, sum(is_answered)::BIGINT AS connects, sum(cc90)::BIGINT AS cc90s,
       coalesce(sum(talk_duration), 0)::BIGINT AS talk_secs, count(client_id) AS closing_calls,
       avg(cc90) AS cc90_rate
FROM call_facts f
JOIN dialer_classification USING (call_id)
LEFT JOIN sale_attribution USING (call_id)
WHERE is_inbound = 0 AND f.call_created_at IS NOT NULL
GROUP BY ALL
