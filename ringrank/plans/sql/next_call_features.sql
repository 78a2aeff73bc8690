-- uses: call_features
WITH moments AS (
    SELECT * REPLACE ((sum(cc90) OVER so_far - cc90)::BIGINT AS prior_cc90s),
           lead(date_call) OVER so_far AS now,
           lead({'call_id': call_id, 'is_inbound': is_inbound, 'cc90': cc90}) OVER so_far AS next
    FROM call_features
    WINDOW so_far AS (PARTITION BY contact_id ORDER BY call_id)
)
SELECT next.call_id AS call_id, contact_id, now AS date_call, $features, next.cc90 AS cc90
FROM ($features_at_moments)
WHERE next.is_inbound = 0 AND now IS NOT NULL AND date_contact IS NOT NULL
