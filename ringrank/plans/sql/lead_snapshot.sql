-- uses: call_features
SELECT *, 1 AS rn
FROM call_features
QUALIFY call_id = max(call_id) OVER (PARTITION BY contact_id)
