-- uses: countable_calls
SELECT c.id AS call_id, c.call_type, o.originator_id, o.originator_type,
       d.dialed_id, d.dial_result, d.talk_duration, known.id AS contact_id,
       coalesce(c.call_result IN (2, 6) AND d.dial_result = 2 AND d.talk_duration >= 90, false)::INT
           AS leg_cc90
FROM countable_calls c
LEFT JOIN v_call_originator_logs o ON o.v_call_log_id = c.id
LEFT JOIN v_call_dial_logs d ON d.v_call_log_id = c.id
LEFT JOIN contacts known ON known.id = if(c.call_type = 1, o.originator_id, d.dialed_id)
