SELECT DISTINCT p.* EXCLUDE (email, contact_created_date),
       (p.email IS NOT NULL)::INT AS is_email_id_given, v.* EXCLUDE (contact_id)
FROM lead_throttling_leads p
LEFT JOIN lead_throttling_visitors_agg v ON v.contact_id = p.contact_id
WHERE p.created_internally = 0 AND p.contact_created_date >= DATE '2017-05-01'
