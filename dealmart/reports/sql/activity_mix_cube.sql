SELECT month, activity_type_id, is_done, count(*) AS activities, count(DISTINCT user_id) AS users,
    count(DISTINCT deal_id) AS deals
FROM (
    SELECT *, date_trunc('month', activity_timestamp)::DATE AS month,
        coalesce((SELECT min(activity_type_id) FROM dim_activity_types WHERE activity_type_key = activity_type_label),
            0)
            AS activity_type_id
    FROM stg_activities
    WHERE activity_timestamp IS NOT NULL
)
GROUP BY CUBE (month, activity_type_id, is_done)
HAVING count(*) > 0
