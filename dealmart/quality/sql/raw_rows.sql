-- Every raw row, with its text cells as a list.
SELECT 'raw_activity' AS table_name, [activity_id, type, assigned_to_user, deal_id, done, due_to] AS cells, load_date
FROM raw_activity
UNION ALL SELECT 'raw_activity_types', [id, name, active, type], NULL FROM raw_activity_types
UNION ALL SELECT 'raw_deal_changes', [deal_id, change_time, changed_field_key, new_value], load_date
    FROM raw_deal_changes
UNION ALL SELECT 'raw_fields', [id, field_key, name, field_value_options], NULL FROM raw_fields
UNION ALL SELECT 'raw_stages', [stage_id, stage_name], NULL FROM raw_stages
UNION ALL SELECT 'raw_users', [id, name, email, modified], load_date FROM raw_users
