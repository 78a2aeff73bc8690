-- uses: next_call_features, scoring_features
WITH observed AS (
    SELECT is_past, unnest([$numeric_feature_names]) AS feature,
           unnest([$numeric_features]::DOUBLE[]) AS value
    FROM (
        SELECT true AS is_past, $numeric_features FROM next_call_features
        UNION ALL SELECT false, $numeric_features FROM scoring_features
    )
)
SELECT feature,
       count(value) FILTER (is_past) AS past_count,
       avg(value) FILTER (is_past) AS past_mean,
       stddev_pop(value) FILTER (is_past) AS past_stddev,
       count(value) FILTER (NOT is_past) AS current_count,
       count(*) FILTER (NOT is_past AND value IS NULL) AS current_nulls,
       avg(value) FILTER (NOT is_past) AS current_mean,
       stddev_pop(value) FILTER (NOT is_past) AS current_stddev,
       if(count(DISTINCT value) FILTER (is_past) > 1, current_mean - past_mean, NULL) / past_stddev
           AS mean_shift
FROM (SELECT unnest([$numeric_feature_names]) AS feature)
LEFT JOIN observed USING (feature)
GROUP BY feature
