-- Every raw cell that should hold a time.
SELECT 'change_time' AS source, change_time AS raw_text FROM raw_deal_changes
UNION ALL SELECT 'add_time', new_value FROM raw_deal_changes WHERE lower(changed_field_key) = 'add_time'
UNION ALL SELECT 'due_to', due_to FROM raw_activity
UNION ALL SELECT 'modified', modified FROM raw_users
