-- uses: call_facts, contact_dimensions
SELECT client_id, client_created_at, call_id, contact_id, call_created_at
FROM call_facts
JOIN contact_dimensions USING (contact_id)
WHERE cc90 = 1 AND call_created_at <= client_created_at
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY call_id DESC) = 1
