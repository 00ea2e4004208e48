-- The user history without surrogate keys; `covers_from` backdates each user's first version.
SELECT user_id, user_name, email, modified_at AS valid_from,
    lead(modified_at) OVER (PARTITION BY user_id ORDER BY modified_at, user_name, email NULLS FIRST) AS valid_to,
    (valid_to IS NULL)::INTEGER AS is_current,
    if(modified_at = min(modified_at) OVER (PARTITION BY user_id), '-infinity'::TIMESTAMP, modified_at) AS covers_from
FROM stg_users
WHERE modified_at IS NOT NULL
