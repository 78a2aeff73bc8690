-- uses: aligned_feature_matrix, model_inputs, score_leads
WITH own AS (
    SELECT model_name, contact_id, features AS own_features, score_final AS own_score,
           unnest(inputs) AS input_name, unnest(features) AS input_value,
           generate_subscripts(inputs, 1) AS changed
    FROM aligned_feature_matrix
    JOIN model_inputs USING (model_name)
    JOIN score_leads USING (contact_id)
    WHERE model_name = 'production'
),
medians AS (
    SELECT input_name, list_sort(list(input_value))[(count(*) + 1) // 2] AS typical_value
    FROM own GROUP BY input_name
),
vectors AS (
    SELECT * EXCLUDE (own_features),
           [if(i = changed, typical_value, x) FOR x, i IN own_features] AS features
    FROM own JOIN medians USING (input_name)
)
SELECT contact_id,
       row_number() OVER (PARTITION BY contact_id ORDER BY abs(effect_points) DESC, input_name)::INT
           AS reason_rank,
       input_name, input_value, typical_value, effect_points
FROM (SELECT *, ((own_score - score_final) * 1e5)::BIGINT AS effect_points FROM ($vector_scores))
WHERE effect_points <> 0
QUALIFY reason_rank <= 3
