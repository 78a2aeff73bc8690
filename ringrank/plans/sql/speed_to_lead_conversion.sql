-- uses: first_response_hours, lead_outcomes
SELECT CASE
           WHEN hrs_response_weblead > 72 THEN '73+'
           WHEN hrs_response_weblead > 24 THEN '25-72'
           WHEN hrs_response_weblead > 4 THEN '5-24'
           WHEN hrs_response_weblead > 1 THEN '2-4'
           WHEN hrs_response_weblead >= 0 THEN hrs_response_weblead::INT::VARCHAR
           ELSE 'negative'
       END AS response_band,
       count(*) AS leads, count(*) FILTER (cc90s > 0) AS reached, count(client_id) AS closed,
       reached / leads AS reach_rate, closed / leads AS close_rate
FROM first_response_hours JOIN lead_outcomes USING (contact_id)
WHERE call_id = first_call_id AND hrs_response_weblead IS NOT NULL
GROUP BY response_band
