-- uses: lead_outcomes, lead_channel_class
SELECT ['source', 'class', 'all'][1 + grouping(ew_gw) + grouping(lead_source)] AS grain,
       ew_gw, lead_source, count(*) AS leads, count(*) FILTER (valid_lead = 1) AS valid_leads,
       count(*) FILTER (calls > 0) AS called, count(*) FILTER (connects > 0) AS connected,
       count(*) FILTER (cc90s > 0) AS reached, count(client_id) AS closed,
       count(DISTINCT client_id) AS accounts, closed / leads AS close_rate
FROM lead_outcomes JOIN lead_channel_class USING (contact_id)
GROUP BY ROLLUP (ew_gw, lead_source)
HAVING leads > 0
