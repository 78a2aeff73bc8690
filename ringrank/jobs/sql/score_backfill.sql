-- uses: call_facts, countable_calls, lead_snapshot
WITH known AS (
    SELECT *, row_number() OVER latest_first AS recency,
           first_value(call_created_at) OVER latest_first AS latest_at
    FROM (
        SELECT f.*, c.created_at,
               TIMESTAMP '2024-02-01 18:00:00' - to_days(unnest([21, 14, 7, 0])) AS as_of
        FROM call_facts f JOIN countable_calls c ON c.id = f.call_id
    )
    WHERE created_at <= as_of
    WINDOW latest_first AS (PARTITION BY as_of, contact_id ORDER BY call_id DESC)
),
moments AS (
    SELECT as_of, timezone('America/Chicago', timezone('UTC', as_of)) AS now, contact_id,
           latitude, longitude, is_test_prep, lead_source_roll_up, is_phone_lead,
           hr_call_made, dow_call_made, percent_inbounds, lead_age, last_call_cc90,
           totals.* EXCLUDE (as_of, contact_id),
           dayofweek(totals.date_contact) AS dow_contact_created,
           hour(totals.date_contact) AS hr_contact_created
    FROM lead_snapshot JOIN (
        SELECT as_of, contact_id, count(*) AS previous_attempts, sum(is_answered) AS total_connects,
               sum(is_inbound) AS total_inbounds, sum(talk_duration) / 60 AS total_talktime_mins,
               count(*) FILTER (cc90 = 1 AND call_created_at < latest_at) AS prior_cc90s,
               arg_max(call_created_at, call_id) FILTER (cc90 = 1) AS last_cc90_timestamp,
               max(contact_created_at) FILTER (recency = 1) AS date_contact,
               max(cc90) FILTER (recency = 1) AS cc90
        FROM known GROUP BY ALL
    ) totals USING (contact_id)
),
examples AS (SELECT *, 'production' AS model_name FROM ($features_at_moments))
SELECT as_of, contact_id, score_final FROM ($example_scores)
