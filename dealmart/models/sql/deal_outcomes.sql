SELECT c.deal_id, c.created_at, c.stage_id, c.owner_id, c.lost_reason_id, c.status,
    f.valid_from AS first_change_at, c.valid_from AS last_change_at, z.valid_from AS closed_at,
    c.valid_from::DATE - c.created_at::DATE AS age_days, c.stage_events, c.owner_events
FROM deal_versions c
JOIN deal_versions f ON f.deal_id = c.deal_id AND f.version_no = 1
LEFT JOIN closing_versions z ON z.deal_id = c.deal_id
WHERE c.is_current = 1
