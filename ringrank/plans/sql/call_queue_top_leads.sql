-- uses: score_leads, call_facts
SELECT jurisdiction_id,
       (row_number() OVER (PARTITION BY jurisdiction_id ORDER BY score_final DESC, contact_id))::INT
           AS queue_position,
       contact_id, score_final
FROM score_leads
JOIN contacts ON id = contact_id
ANTI JOIN (
    SELECT contact_id FROM call_facts
    WHERE is_inbound = 0 AND call_created_at > TIMESTAMP '2024-01-31 12:00:00'
) USING (contact_id)
QUALIFY queue_position <= 50
