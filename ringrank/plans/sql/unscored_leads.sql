-- uses: aligned_feature_matrix, model_inputs, score_leads
SELECT id AS contact_id, jurisdiction_id, null_inputs,
       if(null_inputs IS NULL, 'no_calls', 'null_inputs') AS reason
FROM contacts
LEFT JOIN (
    SELECT contact_id,
           array_to_string([name FOR name, i IN inputs IF features[i] IS NULL], ',') AS null_inputs
    FROM aligned_feature_matrix JOIN model_inputs USING (model_name)
    WHERE model_name = 'production'
) vectors ON vectors.contact_id = id
WHERE valid_lead = 1 AND contact_status_id IN (1, 2)
    AND id NOT IN (SELECT contact_id FROM score_leads)
