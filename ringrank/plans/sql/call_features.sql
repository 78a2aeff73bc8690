-- uses: call_history, campaign_subject_flags, lead_channel_class, external_lead_profiles
SELECT call_id, date_call, hr_call_made, day_call_made, dow_call_made, week_call_made,
       h.is_phone_lead, hrs_response_weblead, is_inbound, contact_id, date_contact,
       dow_contact_created, hr_contact_created, is_test_prep, is_subject_na, is_ew_lead,
       coalesce(latitude, -200) AS latitude, coalesce(longitude, -200) AS longitude,
       coalesce(tags_name, 'None') AS tags_name,
       coalesce(lead_source_roll_up, 'None') AS lead_source_roll_up,
       coalesce(created_internally, 0) AS created_internally,
       coalesce(requested_specific_tutor, 0) AS requested_specific_tutor,
       coalesce(is_email_id_given, 0) AS is_email_id_given,
       attempt_ord, previous_attempts, lead_age_at_call AS lead_age, total_connects, total_inbounds,
       cumulative_talktime_secs / 60 AS total_talktime_mins, last_call_cc90, last_cc90_timestamp,
       prior_cc90s, total_inbounds // attempt_ord AS percent_inbounds,
       if(lead_age_at_call > 0, prior_cc90s / (lead_age_at_call / 24), 0) AS frequency_cc90s,
       talk_duration / 60 AS talk_duration_mins, cc90,
       client_closed_this_call AS closed_that_call, client_closed_ever AS closed_ever
FROM call_history h
JOIN campaign_subject_flags USING (contact_id)
JOIN lead_channel_class USING (contact_id)
LEFT JOIN external_lead_profiles USING (contact_id)
WHERE valid_lead = 1 AND contact_status_id IN (1, 2)
