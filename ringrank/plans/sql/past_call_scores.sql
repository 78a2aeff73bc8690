-- Each past outbound call with its outcome and its score under the production model.
-- uses: next_call_features
WITH examples AS (SELECT *, 'production' AS model_name FROM next_call_features)
SELECT call_id, date_call, cc90, score_final FROM ($example_scores)
