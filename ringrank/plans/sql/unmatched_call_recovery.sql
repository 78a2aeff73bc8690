-- uses: call_phones
SELECT call_id, phone, count(seen.contact_id) AS candidates,
       first(seen.contact_id ORDER BY calls DESC, seen.contact_id DESC) AS suggested_contact_id,
       coalesce(max(calls), 0) AS supporting_calls
FROM call_phones unmatched
LEFT JOIN (
    SELECT phone, contact_id, count(*) AS calls
    FROM call_phones WHERE contact_id IS NOT NULL GROUP BY ALL
) seen USING (phone)
WHERE unmatched.contact_id IS NULL
GROUP BY call_id, phone
