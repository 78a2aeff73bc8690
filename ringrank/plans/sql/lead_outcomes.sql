-- Every contact with its dimensions and its call counts.
-- uses: contact_dimensions, call_facts
SELECT d.*, count(call_id) AS calls, count(*) FILTER (is_answered = 1) AS connects,
       count(*) FILTER (cc90 = 1) AS cc90s
FROM contact_dimensions d LEFT JOIN call_facts f ON f.contact_id = d.contact_id
GROUP BY ALL
