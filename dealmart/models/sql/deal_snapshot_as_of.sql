SELECT deal_id, valid_from, created_at, stage_id,
    (SELECT min(stage_name) FROM dim_stages s WHERE s.stage_id = v.stage_id) AS stage_name,
    owner_id, lost_reason_id, status, DATE '2024-07-01' - created_at::DATE AS age_days
FROM lasting_states v
WHERE valid_from <= '2024-07-01' AND ends_at > '2024-07-01'
