SELECT date_trunc('month', time)::DATE AS month, step_kind, step_id, step_name, count(DISTINCT deal_id) AS deals
FROM (
    SELECT valid_from AS time, 'stage' AS step_kind, stage_id_event AS step_id, deal_id,
        (SELECT min(stage_name) FROM dim_stages WHERE stage_id = stage_id_event) AS step_name
    FROM deal_events
    UNION ALL
    SELECT activity_timestamp, 'activity', t.activity_type_id, deal_id,
        (SELECT min(activity_name) FROM dim_activity_types n WHERE n.activity_type_id = t.activity_type_id)
    FROM stg_activities JOIN dim_activity_types t ON activity_type_key = activity_type_label
    WHERE is_done = 1
)
WHERE time IS NOT NULL AND step_id IS NOT NULL AND deal_id IS NOT NULL
GROUP BY ALL
