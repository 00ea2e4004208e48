SELECT i.narrow AS activity_type_id, trim(name, ' ') AS activity_name, lower(trim(type, ' ')) AS activity_type_key,
    coalesce(lower(active) = 'yes', false)::INTEGER AS is_active
FROM raw_activity_types
LEFT JOIN readable_integers i ON i.text = trim(id, ' ')
