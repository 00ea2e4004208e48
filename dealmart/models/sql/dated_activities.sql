-- The staged activities, with the day on which each row was loaded.
SELECT i.wide AS activity_id, d.wide AS deal_id, u.wide AS user_id, lower(trim(a.type, ' ')) AS activity_type_label,
    coalesce(lower(a.done) = 'true', false)::INTEGER AS is_done, t.parsed_at AS activity_timestamp,
    'crm_system' AS source_system, a.load_date
FROM raw_activity a
JOIN readable_integers i ON i.text = trim(a.activity_id, ' ')
LEFT JOIN readable_integers d ON d.text = trim(a.deal_id, ' ')
LEFT JOIN readable_integers u ON u.text = trim(a.assigned_to_user, ' ')
LEFT JOIN readable_times t ON t.text = trim(a.due_to, ' ')
