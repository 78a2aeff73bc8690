-- uses: call_facts, call_ordinals
SELECT least(ob_attempt_ordinal, 30)::INT AS attempt, count(*) AS calls,
       sum(is_answered)::BIGINT AS connects, sum(cc90)::BIGINT AS cc90s, avg(cc90) AS cc90_rate,
       count(*) FILTER (cc90_ordinal = 1) AS first_cc90s,
       sum(first_cc90s) OVER (ORDER BY attempt) / nullif(sum(first_cc90s) OVER (), 0)
           AS cumulative_first_share
FROM call_facts JOIN call_ordinals USING (call_id, contact_id)
WHERE is_inbound = 0
GROUP BY attempt
