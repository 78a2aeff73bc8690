-- uses: call_running_totals
SELECT call_id, contact_id, coalesce(tags, 0) AS tag_rows, previous_attempts AS attempt_ord,
       COLUMNS(['previous_attempts', 'total_connects', 'total_inbounds', 'previous_cc90s',
                'cumulative_talktime_secs']) * coalesce(tags, 1)
FROM call_running_totals
LEFT JOIN (
    SELECT taggable_id, count(*) AS tags FROM taggings WHERE taggable_type = 'Contact' GROUP BY ALL
) ON taggable_id = contact_id
WHERE contact_id IS NOT NULL
