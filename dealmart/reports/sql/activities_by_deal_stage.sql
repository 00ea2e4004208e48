SELECT coalesce(status, 'no_version') AS status, coalesce(stage_id, 0) AS stage_id,
    coalesce(activity_type_label, '') AS activity_type_label, count(*) AS activities,
    count(*) FILTER (is_done = 1) AS done_activities, count(*) FILTER (user_id = owner_id) AS by_owner,
    count(DISTINCT deal_id) AS deals
FROM activity_context
GROUP BY ALL
