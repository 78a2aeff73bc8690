-- uses: call_facts, dialer_classification, call_ordinals, call_running_totals, call_cc90_recency
-- uses: prior_cc90_counts, call_calendar_ages, first_response_hours, sale_attribution
-- uses: contact_call_totals, contact_dimensions, lead_channel_class, lead_form_fields
SELECT f.*, auto_1_manual_2, total_connects, total_inbounds, previous_attempts, previous_cc90s,
       cumulative_talktime_secs, last_call_cc90, last_cc90_timestamp, jurisdiction_id,
       f.call_created_at AS date_call, f.contact_created_at AS date_contact,
       calendar.* EXCLUDE (call_id), valid_lead, contact_status, contact_status_id,
       is_answered::VARCHAR AS connects, d.lead_source,
       coalesce(is_phone_lead, 0) AS is_phone_lead, hrs_response_weblead, device, ew_gw,
       subject_type, subject, d.client_id, d.client_created_at,
       ordinals.* EXCLUDE (call_id, contact_id), prior_cc90s, last_cc90,
       coalesce(client_closed_ever, 0) AS client_closed_ever,
       (f.call_id IN (SELECT call_id FROM sale_attribution))::INT AS client_closed_this_call,
       how_soon, grade_level, who_needs_tutor, total_cc90s, total_attempts
FROM call_facts f
JOIN dialer_classification USING (call_id)
JOIN call_ordinals ordinals USING (call_id)
JOIN call_running_totals USING (call_id)
JOIN call_cc90_recency USING (call_id)
JOIN prior_cc90_counts USING (call_id)
JOIN call_calendar_ages calendar USING (call_id)
JOIN first_response_hours USING (call_id)
LEFT JOIN contact_call_totals t ON t.contact_id = f.contact_id
LEFT JOIN contact_dimensions d ON d.contact_id = f.contact_id
LEFT JOIN lead_channel_class channel ON channel.contact_id = f.contact_id
LEFT JOIN lead_form_fields form ON form.contact_id = f.contact_id
