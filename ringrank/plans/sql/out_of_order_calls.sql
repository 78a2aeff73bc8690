-- uses: call_facts
SELECT call_id, contact_id, call_created_at,
       max(call_created_at) OVER (PARTITION BY contact_id ORDER BY call_id) AS latest_before,
       (epoch_us(latest_before) - epoch_us(call_created_at)) / 1e6 AS behind_secs
FROM call_facts
WHERE contact_id IS NOT NULL
QUALIFY call_created_at < latest_before
