-- uses: contact_dimensions
SELECT DISTINCT contact_id, channel_key,
       if(lead_source IS NULL, NULL, coalesce(class.ew_gw, 'GW')) AS ew_gw,
       coalesce(class.ew_gw = 'EW', false)::INT AS is_ew_lead,
       coalesce(lead_source IN ('Phone', 'Phone - Paid', 'Phone - Organic'), false)::INT
           AS is_phone_lead
FROM (
    SELECT *, lead_source || if(
               lead_source = 'Paid Search - Google',
               ':' || subject_type
                   || if(subject_type IN ('Tutor', 'Tutors', 'Tutoring'), ':' || subject, ''),
               ''
           ) AS channel_key
    FROM contact_dimensions
)
LEFT JOIN ew_gw_lookup class ON class.identifier = channel_key
