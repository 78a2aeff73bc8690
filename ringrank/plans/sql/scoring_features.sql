-- uses: lead_snapshot
WITH moments AS (SELECT *, TIMESTAMP '2024-02-01 12:00:00' AS now FROM lead_snapshot)
SELECT contact_id, date_contact, $features, cc90, closed_that_call, closed_ever
FROM ($features_at_moments)
