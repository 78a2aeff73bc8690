-- uses: call_facts
SELECT *, coalesce(strftime(call_created_at, '%Y-%m'), 'unknown') AS call_month
FROM call_facts
WHERE cc90 = 1
