WITH links(table_name, column_name, pointers, targets) AS (
    SELECT 'v_call_originator_logs', 'v_call_log_id', list(v_call_log_id), 'calls'
    FROM v_call_originator_logs
    UNION ALL
    SELECT 'v_call_dial_logs', 'v_call_log_id', list(v_call_log_id), 'calls' FROM v_call_dial_logs
    UNION ALL SELECT 'contacts', 'client_id', list(client_id), 'accounts' FROM contacts
    UNION ALL SELECT 'lead_source', 'ad_group_id', list(ad_group_id), 'ad groups' FROM lead_source
    UNION ALL SELECT 'lead_source', 'lead_id', list(lead_id), 'contacts' FROM lead_source
    UNION ALL
    SELECT 'lead_throttling_leads', 'contact_id', list(contact_id), 'contacts'
    FROM lead_throttling_leads
    UNION ALL
    SELECT 'lead_throttling_visitors_agg', 'contact_id', list(contact_id), 'contacts'
    FROM lead_throttling_visitors_agg
    UNION ALL
    SELECT 'taggings', 'taggable_id', list(taggable_id), 'contacts'
    FROM taggings WHERE taggable_type = 'Contact'
),
existing(targets, id) AS (
    SELECT 'calls', id FROM v_call_logs
    UNION SELECT 'accounts', id FROM client_accounts
    UNION SELECT 'ad groups', ad_group_id FROM subject_campaign_lookup
    UNION SELECT 'contacts', id FROM contacts
),
orphans AS (
    SELECT table_name, column_name, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_keys
    FROM (SELECT table_name, column_name, targets, unnest(pointers) AS id FROM links)
    ANTI JOIN existing USING (targets, id)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(len(pointers), 0) AS row_count,
       coalesce(len(pointers) - list_count(pointers), 0) AS null_rows,
       coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_keys, 0) AS orphan_keys
FROM links LEFT JOIN orphans USING (table_name, column_name)
