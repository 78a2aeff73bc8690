-- uses: next_call_features
WITH examples AS (
    SELECT *, unnest((SELECT list(model_name) FROM score_models)) AS model_name
    FROM next_call_features
),
losses AS MATERIALIZED (
    SELECT model_name, contact_id, call_id, least(greatest(score_final, 1e-5), 1 - 1e-5) AS held,
           -ln(if(cc90 = 1, held, 1 - held)) AS loss
    FROM ($example_scores)
),
gains AS (
    SELECT own.model_name, own.contact_id, avg(production.loss - own.loss) AS gain
    FROM losses own JOIN losses production USING (call_id)
    WHERE production.model_name = 'production'
    GROUP BY ALL
),
compared AS (
    SELECT model_name, count(gain) AS leads, avg(gain) AS mean_gain,
           stddev_samp(gain) / sqrt(leads) AS std_error,
           coalesce(mean_gain > 1.96 * std_error, false)::INT AS passes
    FROM score_models LEFT JOIN gains USING (model_name)
    GROUP BY model_name
)
SELECT *, (model_name = coalesce(
           (SELECT first(model_name ORDER BY mean_gain DESC, model_name) FROM compared WHERE passes = 1),
           'production'))::INT AS is_chosen
FROM compared
