-- uses: scoring_features, model_inputs
WITH lead_values AS (
    SELECT unnest([$numeric_feature_names, 'is_lead_source_roll_up_' || lead_source_roll_up])
               AS input_name,
           unnest([$numeric_features, 1]::DOUBLE[]) AS value
    FROM scoring_features
    UNION ALL
    SELECT unnest([$numeric_feature_names]), 0
),
offered AS (
    SELECT unnest((SELECT list(model_name) FROM score_models)) AS model_name, input_name,
           count(*) FILTER (value <> 0) AS nonzero, count(*) FILTER (value IS NULL) AS missing
    FROM lead_values
    GROUP BY input_name
),
wanted AS (SELECT model_name, unnest(inputs) AS input_name, nodes FROM model_inputs)
SELECT model_name, input_name,
       if(nodes IS NULL, 'dropped', if(nonzero IS NULL, 'zero_filled', 'used'))
           AS state,
       coalesce(len([n FOR n IN nodes IF n.feature = input_name]), 0) AS split_count,
       coalesce(nonzero, 0) AS nonzero_leads, coalesce(missing, 0) AS null_leads
FROM offered FULL JOIN wanted USING (model_name, input_name)
