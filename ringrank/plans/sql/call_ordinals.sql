-- uses: call_facts
SELECT call_id, contact_id,
       row_number() OVER (PARTITION BY contact_id ORDER BY call_id) AS attempt_ord,
       if(is_inbound = 1, row_number() OVER by_direction, NULL) AS ib_attempt_ordinal,
       if(is_inbound = 0, row_number() OVER by_direction, NULL) AS ob_attempt_ordinal,
       if(cc90 = 1, row_number() OVER by_outcome, NULL) AS cc90_ordinal
FROM call_facts
WINDOW by_direction AS (PARTITION BY contact_id, is_inbound ORDER BY call_id),
       by_outcome AS (PARTITION BY contact_id, cc90 ORDER BY call_id)
