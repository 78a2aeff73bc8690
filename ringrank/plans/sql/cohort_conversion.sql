-- uses: call_facts
SELECT date_trunc('week', born)::DATE AS cohort_week, count(DISTINCT c.id) AS leads,
       count(DISTINCT c.id) FILTER (call_created_at < born + INTERVAL 1 DAY) AS reached_1d,
       count(DISTINCT c.id) FILTER (call_created_at < born + INTERVAL 7 DAY) AS reached_7d,
       count(DISTINCT c.id) FILTER (call_created_at < born + INTERVAL 30 DAY) AS reached_30d,
       count(DISTINCT c.id) FILTER (
           timezone('America/Chicago', timezone('UTC', a.created_at)) < born + INTERVAL 30 DAY
       ) AS closed_30d
FROM (SELECT *, timezone('America/Chicago', timezone('UTC', created_at)) AS born FROM contacts) c
LEFT JOIN client_accounts a ON a.id = c.client_id
LEFT JOIN call_facts f ON f.contact_id = c.id AND f.cc90 = 1
WHERE valid_lead = 1 AND born IS NOT NULL
GROUP BY ALL
