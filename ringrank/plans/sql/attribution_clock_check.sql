-- uses: call_facts
SELECT a.id AS client_id,
       max(call_id) FILTER (call_created_at <= a.created_at) AS mixed_call_id,
       max(call_id) FILTER (
           call_created_at <= timezone('America/Chicago', timezone('UTC', a.created_at))
       ) AS same_clock_call_id,
       (mixed_call_id IS DISTINCT FROM same_clock_call_id)::INT AS differs
FROM client_accounts a
LEFT JOIN contacts c ON c.client_id = a.id
LEFT JOIN call_facts f ON f.contact_id = c.id AND f.cc90 = 1
GROUP BY a.id
