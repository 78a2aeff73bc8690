-- uses: call_facts
SELECT call_id,
       hour(call_created_at)::INT AS hr_call_made,
       day(call_created_at)::INT AS day_call_made,
       dayofweek(call_created_at)::INT AS dow_call_made,
       week(call_created_at)::INT AS week_call_made,
       hour(contact_created_at)::INT AS hr_contact_created,
       dayofweek(contact_created_at)::INT AS dow_contact_created,
       date_diff('hour', contact_created_at, call_created_at)::DOUBLE AS lead_age_at_call,
       date_diff('hour', contact_created_at, TIMESTAMP '2024-02-01 12:00:00')::DOUBLE
           AS lead_age_current
FROM call_facts
