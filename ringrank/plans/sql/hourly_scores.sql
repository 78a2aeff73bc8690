-- Each lead's score at every calling hour of the next day.
-- uses: lead_snapshot
WITH moments AS (
    SELECT *, TIMESTAMP '2024-02-02 00:00:00' + to_hours(unnest(range(8, 21))) AS now
    FROM lead_snapshot
),
examples AS (SELECT *, 'production' AS model_name FROM ($features_at_moments))
SELECT contact_id, hr_call_made, score_final FROM ($example_scores)
