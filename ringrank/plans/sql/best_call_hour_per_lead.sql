-- uses: hourly_scores
SELECT contact_id, first(hr_call_made ORDER BY score_final DESC, hr_call_made) AS best_hour,
       max(score_final) AS best_score, min(score_final) AS worst_score
FROM hourly_scores
GROUP BY contact_id
