-- uses: lead_outcomes, lead_form_fields, external_lead_profiles
SELECT attribute, attribute_value, count(*) AS leads, count(*) FILTER (cc90s > 0) AS reached,
       count(client_id) AS closed, reached / leads AS reach_rate, closed / leads AS close_rate
FROM (
    SELECT cc90s, client_id,
           unnest(['how_soon', 'grade_level', 'who_needs_tutor', 'subject', 'device',
                   'browser_name', 'first_page']) AS attribute,
           unnest([how_soon, grade_level, who_needs_tutor, subject, device,
                   browser_name, string_split(first_page, '?')[1]]) AS attribute_value
    FROM lead_outcomes
    JOIN lead_form_fields USING (contact_id)
    LEFT JOIN external_lead_profiles USING (contact_id)
    WHERE valid_lead = 1
)
GROUP BY attribute, attribute_value
