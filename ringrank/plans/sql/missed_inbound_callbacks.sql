-- uses: call_facts
SELECT missed.call_id, missed.contact_id, missed.call_created_at AS missed_at,
       back.call_id AS callback_id, back.cc90 AS callback_cc90,
       (epoch_us(back.call_created_at) - epoch_us(missed.call_created_at)) / 1e6 AS wait_secs
FROM call_facts missed
LEFT JOIN (SELECT * FROM call_facts WHERE is_inbound = 0) back
    ON back.contact_id = missed.contact_id AND back.call_created_at > missed.call_created_at
WHERE missed.is_inbound = 1 AND missed.is_answered = 0
    AND missed.contact_id IS NOT NULL AND missed.call_created_at IS NOT NULL
QUALIFY
    row_number() OVER (PARTITION BY missed.call_id ORDER BY back.call_created_at, back.call_id) = 1
