-- uses: scoring_features
WITH examples AS (
    SELECT *, unnest(['production', 'candidate']) AS model_name FROM scoring_features
),
ranked AS (
    SELECT model_name, contact_id, score_final,
           (row_number() OVER (PARTITION BY model_name ORDER BY score_final DESC, contact_id) - 1)
               * 10 // count(*) OVER (PARTITION BY model_name) + 1 AS decile
    FROM (SELECT * FROM ($example_scores) QUALIFY count(*) OVER (PARTITION BY contact_id) = 2)
)
SELECT p.decile::INT AS production_decile, c.decile::INT AS candidate_decile, count(*) AS leads,
       avg(p.score_final) AS mean_production_score, avg(c.score_final) AS mean_candidate_score
FROM ranked p JOIN ranked c USING (contact_id)
WHERE p.model_name = 'production' AND c.model_name = 'candidate'
GROUP BY ALL
