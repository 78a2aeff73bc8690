-- Each call with the digits of its outside number.
-- uses: call_facts
SELECT call_id, contact_id, if(len(digits) >= 7, digits, NULL) AS phone
FROM (
    SELECT *,
           regexp_replace(if(is_inbound = 1, caller_id, dialed_number), '[^0-9]', '', 'g') AS digits
    FROM call_facts
)
