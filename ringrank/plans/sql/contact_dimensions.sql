SELECT DISTINCT c.id AS contact_id, c.jurisdiction_id, c.valid_lead, c.contact_status_id,
       c.contact_status, a.id AS client_id, a.created_at AS client_created_at,
       (a.id IS NOT NULL)::INT AS client_closed_ever,
       s.lead_source, s.device, ad.subject_type, ad.subject
FROM contacts c
LEFT JOIN client_accounts a ON a.id = c.client_id
LEFT JOIN lead_source s ON s.lead_id = c.id
LEFT JOIN subject_campaign_lookup ad ON ad.ad_group_id = s.ad_group_id
