-- The raw tables with their text columns, and the places among those of their sort and time columns.
SELECT * FROM (
    VALUES ('raw_activity', ['activity_id', 'type', 'assigned_to_user', 'deal_id', 'done', 'due_to'], 1, 6),
        ('raw_activity_types', ['id', 'name', 'active', 'type'], 1, NULL),
        ('raw_deal_changes', ['deal_id', 'change_time', 'changed_field_key', 'new_value'], 2, 2),
        ('raw_fields', ['id', 'field_key', 'name', 'field_value_options'], 1, NULL),
        ('raw_stages', ['stage_id', 'stage_name'], 1, NULL),
        ('raw_users', ['id', 'name', 'email', 'modified'], 1, 4)
) declared(table_name, names, sort_place, time_place)
