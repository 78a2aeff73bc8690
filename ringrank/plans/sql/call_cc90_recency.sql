-- uses: call_facts, contact_call_totals
SELECT call_id, contact_id, if(cc90 = 1, call_created_at, NULL) AS date_cc90,
       lag(cc90) OVER so_far AS last_call_cc90,
       last_value(if(cc90 = 1, call_created_at, NULL) IGNORE NULLS) OVER so_far
           AS last_cc90_timestamp,
       coalesce(call_id = last_cc90_call_id, false)::INT AS last_cc90
FROM call_facts
LEFT JOIN contact_call_totals USING (contact_id)
WINDOW so_far AS (PARTITION BY contact_id ORDER BY call_id)
