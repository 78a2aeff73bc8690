-- uses: call_facts
SELECT (isodow(call_created_at) - 1)::INT AS call_weekday, hour(call_created_at)::INT AS call_hour,
       count(*) AS calls, count(DISTINCT contact_id) AS contacts,
       sum(is_answered)::BIGINT AS connects, sum(cc90)::BIGINT AS cc90s,
       avg(is_answered) AS connect_rate, avg(cc90) AS cc90_rate
FROM call_facts
WHERE is_inbound = 0 AND call_created_at IS NOT NULL
GROUP BY ALL
