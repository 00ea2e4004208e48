WITH known AS (
    SELECT deal_id, valid_from,
        last_value(stage_id_event IGNORE NULLS) OVER deal AS old_stage_id,
        last_value(user_id_event IGNORE NULLS) OVER deal AS old_owner_id,
        count(lost_reason_id_event) OVER deal > 0 AS was_lost
    FROM deal_versions
    WHERE load_date <= '2024-07-01'
    WINDOW deal AS (PARTITION BY deal_id ORDER BY version_no)
    QUALIFY lead(valid_from) OVER deal IS DISTINCT FROM valid_from
)
SELECT activity_id, a.deal_id, activity_timestamp, k.valid_from AS old_valid_from, deal_valid_from AS new_valid_from,
    old_stage_id, stage_id AS new_stage_id, old_owner_id, owner_id AS new_owner_id,
    CASE WHEN was_lost THEN 'lost' WHEN old_stage_id = 10 THEN 'won' WHEN NOT was_lost THEN 'open' END AS old_status,
    status AS new_status
FROM activity_context a
ASOF LEFT JOIN known k ON k.deal_id = a.deal_id AND activity_timestamp >= k.valid_from
WHERE load_date <= '2024-07-01' AND activity_timestamp < '2024-07-01'
    AND (old_valid_from IS DISTINCT FROM new_valid_from OR old_stage_id IS DISTINCT FROM new_stage_id
        OR old_owner_id IS DISTINCT FROM new_owner_id OR old_status IS DISTINCT FROM new_status)
