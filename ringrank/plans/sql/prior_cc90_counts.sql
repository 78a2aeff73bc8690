-- uses: call_facts
SELECT f.call_id, f.contact_id, f.call_created_at, nullif(count(earlier.call_id), 0) AS prior_cc90s
FROM call_facts f
LEFT JOIN (SELECT * FROM call_facts WHERE cc90 = 1) earlier
    ON earlier.contact_id = f.contact_id AND earlier.call_created_at < f.call_created_at
GROUP BY ALL
