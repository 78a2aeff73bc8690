-- uses: scoring_features
SELECT contact_id, 'is_lead_source_roll_up_' || level AS column_name,
       (lead_source_roll_up = level)::INT AS flag
FROM (
    SELECT *, unnest(
               (SELECT list_sort(list(DISTINCT lead_source_roll_up))[2:] FROM scoring_features)
           ) AS level
    FROM scoring_features
)
