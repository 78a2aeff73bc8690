-- uses: lead_outcomes
SELECT tag_id, count(*) AS leads, sum(calls)::BIGINT AS calls, sum(cc90s)::BIGINT AS cc90s,
       count(client_id) AS closed,
       closed / leads / nullif((SELECT avg(client_closed_ever) FROM lead_outcomes), 0) AS close_lift
FROM (SELECT DISTINCT * FROM taggings WHERE taggable_type = 'Contact' AND tag_id IS NOT NULL)
JOIN lead_outcomes ON contact_id = taggable_id
GROUP BY tag_id
