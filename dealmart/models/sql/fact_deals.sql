SELECT dk.snapshot_sk AS deal_snapshot_sk, v.deal_id, coalesce(f.id, '') AS field_id,
    coalesce(uk.snapshot_sk, 0) AS user_snapshot_sk, v.user_id_event,
    coalesce(s.stage_id, 0) AS stage_id, coalesce(r.reason_id, 0) AS lost_reason_id,
    v.valid_from::DATE - v.created_at::DATE AS day_in_pipeline,
    v.stage_events AS changed_staged_count, v.owner_events AS changed_users_count,
    coalesce(v.stage_id_event <> 10, false)::INTEGER AS is_inprogress,
    coalesce(v.stage_id_event = 10, false)::INTEGER AS is_passed,
    (v.lost_reason_id_event IS NOT NULL)::INTEGER AS is_fail,
    v.valid_from, u.valid_from AS user_valid_from
FROM deal_versions v
JOIN version_keys dk ON dk.id = v.deal_id AND dk.valid_from = v.valid_from
LEFT JOIN lasting_profiles u ON u.user_id = v.user_id_event AND v.valid_from >= u.covers_from
    AND v.valid_from < coalesce(u.valid_to, 'infinity'::TIMESTAMP)
LEFT JOIN version_keys uk ON uk.id = u.user_id AND uk.valid_from = u.valid_from
LEFT JOIN dim_fields f ON f.field_key = v.field_key
LEFT JOIN dim_stages s ON s.stage_id = v.stage_id_event
LEFT JOIN dim_lost_reasons r ON r.reason_id = v.lost_reason_id_event
