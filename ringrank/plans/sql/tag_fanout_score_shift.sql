-- uses: lead_snapshot, tag_fanout_totals, score_leads
WITH moments AS (
    SELECT s.* REPLACE (
               t.previous_attempts AS previous_attempts, t.total_connects AS total_connects,
               t.total_inbounds AS total_inbounds,
               t.cumulative_talktime_secs / 60 AS total_talktime_mins
           ),
           tag_rows, TIMESTAMP '2024-02-01 12:00:00' AS now
    FROM lead_snapshot s JOIN tag_fanout_totals t ON t.call_id = s.call_id
),
examples AS (SELECT *, 'production' AS model_name FROM ($features_at_moments))
SELECT contact_id, tag_rows, plain.score_final, inflated.score_final AS inflated_score
FROM ($example_scores) inflated JOIN score_leads plain USING (contact_id)
