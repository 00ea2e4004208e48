SELECT model, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM (
    SELECT 'stg_activities', activity_id, to_json(t) FROM stg_activities t
    UNION ALL SELECT 'stg_users', user_id, to_json(t) FROM stg_users t
    UNION ALL SELECT 'stg_stages', stage_id, to_json(t) FROM stg_stages t
    UNION ALL SELECT 'stg_activity_types', activity_type_id, to_json(t) FROM stg_activity_types t
) keyed(model, key_value, content)
GROUP BY ALL
HAVING count(key_value) > 1
