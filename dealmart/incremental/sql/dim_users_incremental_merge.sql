SELECT d.*, last_batch
FROM dim_users d JOIN (
    SELECT user_id,
        1 + (max(load_date) >= '2024-01-01')::INTEGER + (max(load_date) >= '2024-07-01')::INTEGER AS last_batch
    FROM dated_users
    WHERE modified_at IS NOT NULL
    GROUP BY user_id
) USING (user_id)
