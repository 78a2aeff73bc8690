WITH inputs(table_name, key_column) AS (
    VALUES ('v_call_logs', 'id'), ('v_call_originator_logs', 'v_call_log_id'),
           ('v_call_dial_logs', 'v_call_log_id'), ('contacts', 'id'), ('client_accounts', 'id'),
           ('lead_source', 'lead_id'), ('subject_campaign_lookup', 'ad_group_id'),
           ('ew_gw_lookup', 'identifier'), ('lead_throttling_leads', 'contact_id'),
           ('lead_throttling_visitors_agg', 'contact_id'), ('taggings', 'taggable_id'),
           ('score_models', 'model_name')
),
all_rows(table_name, key, content) AS (
    SELECT 'v_call_logs', id::VARCHAR, t::VARCHAR FROM v_call_logs t
    UNION ALL SELECT 'v_call_originator_logs', v_call_log_id, t::VARCHAR
              FROM v_call_originator_logs t
    UNION ALL SELECT 'v_call_dial_logs', v_call_log_id, t::VARCHAR FROM v_call_dial_logs t
    UNION ALL SELECT 'contacts', id, t::VARCHAR FROM contacts t
    UNION ALL SELECT 'client_accounts', id, t::VARCHAR FROM client_accounts t
    UNION ALL SELECT 'lead_source', lead_id, t::VARCHAR FROM lead_source t
    UNION ALL SELECT 'subject_campaign_lookup', ad_group_id, t::VARCHAR
              FROM subject_campaign_lookup t
    UNION ALL SELECT 'ew_gw_lookup', identifier, t::VARCHAR FROM ew_gw_lookup t
    UNION ALL SELECT 'lead_throttling_leads', contact_id, t::VARCHAR FROM lead_throttling_leads t
    UNION ALL SELECT 'lead_throttling_visitors_agg', contact_id, t::VARCHAR
              FROM lead_throttling_visitors_agg t
    UNION ALL SELECT 'taggings', taggable_id, t::VARCHAR FROM taggings t
    UNION ALL SELECT 'score_models', model_name, t::VARCHAR FROM score_models t
)
SELECT table_name, key_column, count(content) AS row_count,
       count(DISTINCT content) AS distinct_rows, count(content) - count(key) AS null_keys,
       count(DISTINCT key) AS distinct_keys,
       count(DISTINCT key) FILTER (copies > 1) AS repeated_keys,
       count(DISTINCT key) FILTER (content <> lowest) AS conflicting_keys
FROM inputs
LEFT JOIN (
    SELECT *, count(*) OVER same_key AS copies, min(content) OVER same_key AS lowest
    FROM all_rows
    WINDOW same_key AS (PARTITION BY table_name, key)
) USING (table_name)
GROUP BY ALL
