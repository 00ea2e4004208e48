SELECT n.deal_id, if(o.deal_id IS NULL, 'new', 'changed') AS change_kind,
    o.stage_id AS old_stage_id, n.stage_id AS new_stage_id, o.owner_id AS old_owner_id, n.owner_id AS new_owner_id,
    o.status AS old_status, n.status AS new_status
FROM (SELECT * FROM lasting_states WHERE valid_from <= '2025-01-01' AND ends_at > '2025-01-01') n
LEFT JOIN (SELECT * FROM lasting_states WHERE valid_from <= '2024-12-11' AND ends_at > '2024-12-11') o USING (deal_id)
WHERE o.stage_id IS DISTINCT FROM n.stage_id OR o.owner_id IS DISTINCT FROM n.owner_id
    OR o.status IS DISTINCT FROM n.status
