WITH activities AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM stg_activities)
SELECT activity_id, a.user_id, activity_timestamp, user_name, email, valid_from AS user_valid_from, is_current,
    count(valid_from) OVER (PARTITION BY row_id)::INTEGER AS matches
FROM activities a
LEFT JOIN user_versions u ON u.user_id = a.user_id
    AND (is_current = 1 OR (valid_from <= activity_timestamp AND activity_timestamp < valid_to))
