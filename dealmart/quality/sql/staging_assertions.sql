SELECT model, column_name, assertion, coalesce(sum(f.failures), 0)::BIGINT AS failures, count(f.failures) = 0 AS passed
FROM (
    VALUES ('stg_activities', 'activity_id', 'not_null'), ('stg_activities', 'user_id', 'not_null'),
        ('stg_activities', 'user_id', 'relationships'),
        ('stg_activity_types', 'activity_type_id', 'unique'), ('stg_activity_types', 'activity_type_id', 'not_null'),
        ('stg_deal_changes', 'deal_id', 'not_null'),
        ('stg_fields', 'id', 'not_null'),
        ('stg_stages', 'stage_id', 'unique'), ('stg_stages', 'stage_id', 'not_null'),
        ('stg_users', 'user_id', 'unique'), ('stg_users', 'user_id', 'not_null'), ('stg_users', 'email', 'not_null')
) declared(model, column_name, assertion)
LEFT JOIN assertion_failures f USING (model, column_name, assertion)
GROUP BY ALL
