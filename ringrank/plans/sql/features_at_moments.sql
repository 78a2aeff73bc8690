-- The model features for each row of `moments`: snapshot columns and a local time `now`.
SELECT * EXCLUDE (age_days) REPLACE (
           if(isnan(latitude), -200, latitude) AS latitude,
           if(isnan(longitude), -200, longitude) AS longitude,
           hour(now)::INT AS hr_call_made,
           (isodow(now) - 1)::INT AS dow_call_made,
           coalesce(prior_cc90s, 0) AS prior_cc90s,
           total_inbounds / previous_attempts AS percent_inbounds,
           24 * age_days AS lead_age,
           cc90 AS last_call_cc90
       ),
       month(date_contact)::INT AS mon_contact_created,
       week(date_contact)::INT AS week_contact_created,
       if(age_days > 0, coalesce(total_talktime_mins, 0) / age_days, -1) AS avg_talktime,
       total_connects / previous_attempts AS percent_connect,
       floor(
           (epoch_us(now) - epoch_us(coalesce(last_cc90_timestamp, '1900-01-01 12:00:00'))) / 864e8
       )::BIGINT AS days_since_last_cc90
FROM (
    SELECT *, floor((epoch_us(now) - epoch_us(date_contact)) / 864e8)::BIGINT AS age_days
    FROM moments
)
