-- uses: next_call_features
WITH examples AS (
    SELECT *, date_trunc('month', date_call)::DATE AS call_month,
           unnest((SELECT list(model_name) FROM score_models)) AS model_name
    FROM next_call_features
),
ranked AS (
    SELECT model_name, call_month, cc90, score_final,
           least(greatest(score_final, 1e-5), 1 - 1e-5) AS held,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM ($example_scores)
    WINDOW by_score AS (PARTITION BY model_name, call_month ORDER BY score_final)
)
SELECT model_name, call_month, count(*) AS calls, sum(cc90)::BIGINT AS cc90s,
       avg(score_final) AS mean_score, avg((score_final - cc90) ^ 2) AS brier,
       avg(-ln(if(cc90 = 1, held, 1 - held))) AS log_loss,
       (sum(mid_rank * cc90) - cc90s * (cc90s + 1) / 2) / nullif(cc90s * (calls - cc90s), 0) AS auc
FROM ranked
GROUP BY model_name, call_month
