-- uses: call_facts
SELECT c.id AS contact_id, jurisdiction_id, count(call_id) AS calls,
       max(call_created_at) FILTER (is_inbound = 0) AS last_outbound_at,
       CASE
           WHEN calls = 0 THEN 'no_calls'
           WHEN last_outbound_at IS NULL THEN 'never_dialled'
           WHEN last_outbound_at < TIMESTAMP '2024-01-18 12:00:00' THEN 'gone_quiet'
       END AS reason
FROM contacts c LEFT JOIN call_facts f ON f.contact_id = c.id
WHERE valid_lead = 1 AND contact_status_id IN (1, 2)
GROUP BY c.id, jurisdiction_id
HAVING reason IS NOT NULL
