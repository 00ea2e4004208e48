SELECT id, field_key, name AS field_display_name FROM raw_fields GROUP BY ALL
