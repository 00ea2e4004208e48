WITH stage_options AS (SELECT option_id, option_label FROM stg_fields WHERE field_key = 'stage_id')
SELECT stage_id, coalesce(stage_name, option_label) AS stage_name
FROM stg_stages LEFT JOIN stage_options ON option_id = stage_id::VARCHAR
