WITH cells(table_name, column_name, raw_value, kind) AS (
    SELECT 'raw_activity', unnest(['activity_id', 'assigned_to_user', 'deal_id', 'due_to']),
        unnest([activity_id, assigned_to_user, deal_id, due_to]), unnest(['wide', 'wide', 'wide', 'time'])
    FROM raw_activity
    UNION ALL
    SELECT 'raw_deal_changes', unnest(['deal_id', 'change_time', 'new_value']),
        unnest([deal_id, change_time, new_value]),
        unnest(['wide', 'time', CASE lower(changed_field_key)
            WHEN 'user_id' THEN 'wide' WHEN 'stage_id' THEN 'narrow' WHEN 'lost_reason' THEN 'narrow'
                WHEN 'add_time' THEN 'time'
        END])
    FROM raw_deal_changes
    UNION ALL SELECT 'raw_users', unnest(['id', 'modified']), unnest([id, modified]), unnest(['wide', 'time'])
        FROM raw_users
    UNION ALL SELECT 'raw_stages', 'stage_id', stage_id, 'narrow' FROM raw_stages
    UNION ALL SELECT 'raw_activity_types', 'id', id, 'narrow' FROM raw_activity_types
)
SELECT table_name, column_name, raw_value, if(trim(raw_value, ' ') <> '', 'unreadable', 'missing') AS reason,
    count(*) AS occurrences
FROM cells
LEFT JOIN readable_integers i ON i.text = trim(raw_value, ' ')
LEFT JOIN readable_times t ON t.text = trim(raw_value, ' ')
WHERE CASE kind WHEN 'wide' THEN i.wide IS NULL WHEN 'narrow' THEN i.narrow IS NULL
    WHEN 'time' THEN t.parsed_at IS NULL END
GROUP BY ALL
