-- uses: scoring_features
WITH examples AS (SELECT *, 'production' AS model_name FROM scoring_features)
SELECT contact_id, score_final FROM ($example_scores)
