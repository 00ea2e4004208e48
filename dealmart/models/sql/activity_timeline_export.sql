SELECT row_number() OVER (
        ORDER BY user_id NULLS FIRST, activity_timestamp NULLS FIRST, activity_id, deal_id NULLS FIRST,
            activity_type_label NULLS FIRST, is_done
    ) AS position,
    user_id, activity_timestamp, activity_id, deal_id, activity_type_label, is_done
FROM stg_activities
