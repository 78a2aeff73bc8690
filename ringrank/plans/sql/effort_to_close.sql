-- uses: call_facts
SELECT a.id AS client_id, sold_at, count(DISTINCT c.id) AS contacts, count(call_id) AS calls,
       count(*) FILTER (cc90 = 1) AS cc90s, coalesce(sum(talk_duration), 0)::BIGINT AS talk_secs,
       min(call_created_at) AS first_call_at,
       floor((epoch_us(sold_at) - epoch_us(first_call_at)) / 864e8)::BIGINT AS days_to_close
FROM (
    SELECT id, timezone('America/Chicago', timezone('UTC', created_at)) AS sold_at
    FROM client_accounts
) a
LEFT JOIN contacts c ON c.client_id = a.id
LEFT JOIN call_facts f ON f.contact_id = c.id AND call_created_at <= sold_at
GROUP BY a.id, sold_at
