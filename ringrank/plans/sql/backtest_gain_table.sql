-- uses: past_call_scores
SELECT *, cc90_rate / nullif((SELECT avg(cc90) FROM past_call_scores), 0) AS lift,
       sum(cc90s) OVER (ORDER BY decile) / nullif(sum(cc90s) OVER (), 0) AS captured_share
FROM (
    SELECT decile::INT AS decile, count(*) AS calls, sum(cc90)::BIGINT AS cc90s,
           avg(score_final) AS mean_score, avg(cc90) AS cc90_rate
    FROM (
        SELECT *, (row_number() OVER (ORDER BY score_final DESC, call_id) - 1)
                      * 10 // count(*) OVER () + 1 AS decile
        FROM past_call_scores
    )
    GROUP BY ALL
)
