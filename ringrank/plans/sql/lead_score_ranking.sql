-- uses: score_leads
SELECT contact_id, score_final, row_number() OVER queue AS queue_position,
       ((queue_position - 1) * 10 // count(*) OVER () + 1)::INT AS decile,
       sum(score_final) OVER queue AS expected_cc90s
FROM score_leads
WINDOW queue AS (ORDER BY score_final DESC, contact_id)
