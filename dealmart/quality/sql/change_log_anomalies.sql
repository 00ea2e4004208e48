WITH deals AS (
    SELECT deal_id, min(add_time_event) AS created_at, count(DISTINCT add_time_event) AS creations,
        min(valid_from) FILTER (lost_reason_id_event IS NOT NULL) AS lost_at
    FROM deal_events
    GROUP BY deal_id
), conflicts AS (
    SELECT deal_id
    FROM deal_events
    GROUP BY deal_id, valid_from, field_key
    HAVING count(DISTINCT coalesce(epoch_us(add_time_event), stage_id_event, user_id_event, lost_reason_id_event)) > 1
)
SELECT deal_id, 'no_creation' AS rule, 1::BIGINT AS findings FROM deals WHERE creations = 0
UNION ALL SELECT deal_id, 'conflicting_creation', creations FROM deals WHERE creations > 1
UNION ALL SELECT deal_id, 'change_before_creation', count(*) FROM deal_events JOIN deals USING (deal_id)
    WHERE valid_from < created_at GROUP BY deal_id
UNION ALL SELECT deal_id, 'same_second_conflict', count(*) FROM conflicts GROUP BY deal_id
UNION ALL SELECT deal_id, 'stage_after_loss', count(*) FROM deal_events JOIN deals USING (deal_id)
    WHERE stage_id_event IS NOT NULL AND valid_from > lost_at GROUP BY deal_id
