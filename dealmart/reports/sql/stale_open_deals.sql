SELECT * FROM (
    SELECT v.deal_id, stage_id, owner_id, valid_from AS last_change_at,
        max(activity_timestamp) FILTER (is_done = 1 AND activity_timestamp <= '2025-01-01') AS last_done_at,
        min(activity_timestamp) FILTER (is_done = 0 AND activity_timestamp > '2025-01-01') AS next_due_at,
        DATE '2025-01-01' - greatest(last_change_at, last_done_at)::DATE AS idle_days
    FROM lasting_states v LEFT JOIN stg_activities USING (deal_id)
    WHERE status = 'open' AND valid_from <= '2025-01-01' AND ends_at > '2025-01-01'
    GROUP BY v.deal_id, stage_id, owner_id, valid_from
)
WHERE idle_days > 30
