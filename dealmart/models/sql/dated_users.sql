-- The staged user profiles, with the day on which each row was loaded.
SELECT i.wide AS user_id, trim(name, ' ') AS user_name, lower(trim(email, ' ')) AS email,
    t.parsed_at AS modified_at, 'crm_system' AS source_system, load_date
FROM raw_users
JOIN readable_integers i ON i.text = trim(id, ' ')
LEFT JOIN readable_times t ON t.text = trim(modified, ' ')
WHERE trim(name, ' ') <> ''
