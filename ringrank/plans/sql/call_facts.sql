-- uses: countable_calls, call_legs
SELECT c.id AS call_id, c.local_time AS call_created_at, c.call_type,
       (c.call_type = 1)::INT AS is_inbound, (c.call_result IN (2, 6))::INT AS is_answered,
       c.call_result, c.caller_id, c.dialed_number, c.provider,
       legs.contact_id, legs.contact_created_at, legs.talk_duration, legs.cc90
FROM countable_calls c
JOIN (
    SELECT call_id, max(contact_id) AS contact_id,
           max(timezone('America/Chicago', timezone('UTC', k.created_at))) AS contact_created_at,
           max(talk_duration) AS talk_duration, max(leg_cc90) AS cc90
    FROM call_legs
    LEFT JOIN contacts k ON k.id = contact_id
    GROUP BY call_id
) legs ON legs.call_id = c.id
