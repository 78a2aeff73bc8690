-- uses: call_facts
SELECT contact_id, count(*) AS total_attempts, nullif(sum(cc90), 0)::BIGINT AS total_cc90s,
       max(call_id) FILTER (cc90 = 1) AS last_cc90_call_id
FROM call_facts
WHERE contact_id IS NOT NULL
GROUP BY contact_id
