-- uses: scoring_features
WITH examples AS (
    SELECT *, unnest((SELECT list(model_name) FROM score_models)) AS model_name
    FROM scoring_features
)
SELECT model_name, contact_id, date_contact, features FROM ($example_vectors)
