-- uses: lead_snapshot
SELECT contact_id,
       coalesce(hrs_response_weblead, -1) AS hrs_response_weblead,
       coalesce(frequency_cc90s, -1) AS frequency_cc90s,
       coalesce(total_connects, 0) AS total_connects,
       coalesce(total_inbounds, 0) AS total_inbounds,
       coalesce(total_talktime_mins, 0) AS total_talktime_mins,
       coalesce(last_call_cc90, 0) AS last_call_cc90,
       coalesce(prior_cc90s, 0) AS prior_cc90s,
       coalesce(last_cc90_timestamp, TIMESTAMP '1900-01-01 12:00:00') AS last_cc90_timestamp,
       coalesce(s.prior_cc90s, 0) / attempt_ord AS percent_cc90s,
       (8 - list_count([
           s.hrs_response_weblead, s.frequency_cc90s, s.total_connects, s.total_inbounds,
           s.total_talktime_mins, s.last_call_cc90, s.prior_cc90s, year(s.last_cc90_timestamp)
       ]))::INT AS filled_values
FROM lead_snapshot s
