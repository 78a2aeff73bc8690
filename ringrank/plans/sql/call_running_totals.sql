-- uses: call_facts
SELECT call_id, contact_id,
       count(*) OVER so_far AS previous_attempts,
       (sum(is_answered) OVER so_far)::BIGINT AS total_connects,
       (sum(is_inbound) OVER so_far)::BIGINT AS total_inbounds,
       (sum(cc90) OVER so_far)::BIGINT AS previous_cc90s,
       (sum(talk_duration) OVER so_far)::BIGINT AS cumulative_talktime_secs
FROM call_facts
WHERE contact_id IS NOT NULL
WINDOW so_far AS (PARTITION BY contact_id ORDER BY call_id)
UNION ALL BY NAME
SELECT call_id FROM call_facts WHERE contact_id IS NULL
