SELECT deal_id, field_key, change_no, change_time,
    (SELECT min(field_display_name) FROM stg_fields f WHERE f.field_key = c.field_key) AS field_name,
    old_value, change_value AS new_value,
    (SELECT min(option_label) FROM stg_fields f WHERE f.field_key = c.field_key AND option_id = old_value) AS old_label,
    (SELECT min(option_label) FROM stg_fields f WHERE f.field_key = c.field_key
        AND option_id = change_value) AS new_label
FROM (
    SELECT *, lag(change_value) OVER (PARTITION BY deal_id, field_key ORDER BY change_no) AS old_value
    FROM field_changes
) c
