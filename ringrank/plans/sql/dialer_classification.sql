SELECT c.id AS call_id,
       if(bool_and(coalesce(
           c.call_type = 2 AND o.originator_type = 'User' AND o.originator_id IN (1000, 1001), false
       )), 1, 2) AS auto_1_manual_2
FROM v_call_logs c
LEFT JOIN v_call_originator_logs o ON o.v_call_log_id = c.id
GROUP BY c.id
