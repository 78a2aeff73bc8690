-- uses: call_phones, contact_call_totals
WITH RECURSIVE
handles(contact_id, kind, value) AS MATERIALIZED (
    SELECT id, 'account', client_id::VARCHAR FROM contacts
    UNION SELECT contact_id, 'phone', phone FROM call_phones WHERE contact_id IS NOT NULL
    UNION
    SELECT contact_id, 'email', translate(
        nullif(trim(email, ' '), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )
    FROM lead_throttling_leads WHERE contact_id IN (SELECT id FROM contacts)
),
offers(contact_id, label) AS (
    SELECT id, id FROM contacts
    UNION
    SELECT contact_id, min(label)
    FROM (
        SELECT kind, value, min(label) AS label
        FROM offers JOIN handles USING (contact_id) GROUP BY ALL
    )
    JOIN handles USING (kind, value)
    GROUP BY contact_id
)
SELECT contact_id, cluster_id, count(*) OVER household AS cluster_size,
       coalesce(sum(total_attempts) OVER household, 0)::BIGINT AS cluster_calls,
       coalesce(sum(total_cc90s) OVER household, 0)::BIGINT AS cluster_cc90s
FROM (SELECT contact_id, min(label) AS cluster_id FROM offers GROUP BY contact_id)
LEFT JOIN contact_call_totals USING (contact_id)
WINDOW household AS (PARTITION BY cluster_id)
