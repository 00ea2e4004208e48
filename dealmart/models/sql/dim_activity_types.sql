SELECT * FROM stg_activity_types
