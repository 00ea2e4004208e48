WITH compared AS (
    SELECT *, row_number() OVER saves = 1 AS is_first,
        user_name IS DISTINCT FROM lag(user_name) OVER saves AS new_name,
        email IS DISTINCT FROM lag(email) OVER saves AS new_email
    FROM lasting_profiles
    WINDOW saves AS (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, valid_from, lead(valid_from) OVER kept AS valid_to, user_name, email,
    (lead(valid_from) OVER kept IS NULL)::INTEGER AS is_current,
    CASE WHEN is_first THEN 'first' WHEN new_name AND new_email THEN 'both'
        WHEN new_name THEN 'name' ELSE 'email' END AS changed
FROM compared
WHERE is_first OR new_name OR new_email
WINDOW kept AS (PARTITION BY user_id ORDER BY valid_from)
