SELECT past.user_id, past.user_name, past.email, past.valid_from, past.valid_to,
    past.user_name <> today.user_name OR past.email IS DISTINCT FROM today.email AS differs_now
FROM user_versions past JOIN user_versions today ON today.user_id = past.user_id AND today.is_current = 1
WHERE past.valid_from <= '2024-01-01' AND (past.valid_to IS NULL OR past.valid_to > '2024-01-01')
