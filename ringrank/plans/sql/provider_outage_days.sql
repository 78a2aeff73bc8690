-- uses: countable_calls
WITH daily AS (
    SELECT provider, local_time::DATE AS call_date, count(*) AS calls,
           count(*) FILTER (call_result IN (2, 6)) AS connects
    FROM countable_calls WHERE local_time IS NOT NULL GROUP BY ALL
)
SELECT *,
       (calls >= 20 AND base_calls >= 20 AND 2 * connects * base_calls < base_connects * calls)::INT
           AS is_outage
FROM (
    SELECT today.*, coalesce(sum(base.calls), 0)::BIGINT AS base_calls,
           coalesce(sum(base.connects), 0)::BIGINT AS base_connects
    FROM daily today
    LEFT JOIN daily base ON base.provider IS NOT DISTINCT FROM today.provider
        AND today.call_date - base.call_date BETWEEN 1 AND 28
    GROUP BY ALL
)
