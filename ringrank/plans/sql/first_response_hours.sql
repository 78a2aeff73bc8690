-- uses: call_facts, lead_channel_class
SELECT f.call_id, f.contact_id, opening.call_id AS first_call_id,
       if(channel.is_phone_lead = 1, NULL,
          date_diff('hour', f.contact_created_at, opening.call_created_at))::DOUBLE
           AS hrs_response_weblead
FROM call_facts f
LEFT JOIN (
    SELECT * FROM call_facts QUALIFY call_id = min(call_id) OVER (PARTITION BY contact_id)
) opening ON opening.contact_id = f.contact_id
LEFT JOIN lead_channel_class channel ON channel.contact_id = f.contact_id
