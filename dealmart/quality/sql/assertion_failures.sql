SELECT model, column_name, assertion, value, count(*) AS failures
FROM (
    SELECT 'stg_activities', 'activity_id', 'not_null', NULL::VARCHAR FROM stg_activities WHERE activity_id IS NULL
    UNION ALL SELECT 'stg_activities', 'user_id', 'not_null', NULL FROM stg_activities WHERE user_id IS NULL
    UNION ALL SELECT 'stg_activity_types', 'activity_type_id', 'not_null', NULL FROM stg_activity_types
        WHERE activity_type_id IS NULL
    UNION ALL SELECT 'stg_deal_changes', 'deal_id', 'not_null', NULL FROM stg_deal_changes WHERE deal_id IS NULL
    UNION ALL SELECT 'stg_fields', 'id', 'not_null', NULL FROM stg_fields WHERE id IS NULL
    UNION ALL SELECT 'stg_stages', 'stage_id', 'not_null', NULL FROM stg_stages WHERE stage_id IS NULL
    UNION ALL SELECT 'stg_users', 'user_id', 'not_null', NULL FROM stg_users WHERE user_id IS NULL
    UNION ALL SELECT 'stg_users', 'email', 'not_null', NULL FROM stg_users WHERE email IS NULL
    UNION ALL SELECT 'stg_activity_types', 'activity_type_id', 'unique', activity_type_id::VARCHAR
        FROM stg_activity_types
        GROUP BY activity_type_id HAVING count(activity_type_id) > 1
    UNION ALL SELECT 'stg_stages', 'stage_id', 'unique', stage_id::VARCHAR FROM stg_stages
        GROUP BY stage_id HAVING count(stage_id) > 1
    UNION ALL SELECT 'stg_users', 'user_id', 'unique', user_id::VARCHAR FROM stg_users
        GROUP BY user_id HAVING count(user_id) > 1
    UNION ALL SELECT 'stg_activities', 'user_id', 'relationships', user_id::VARCHAR FROM stg_activities
        WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stg_users)
) offenders(model, column_name, assertion, value)
GROUP BY ALL
