-- Every staged activity with the deal state and the user profile in force when it was due.
SELECT a.*, d.valid_from AS deal_valid_from, d.stage_id, d.owner_id, d.status,
    u.valid_from AS user_valid_from, u.user_name
FROM dated_activities a
ASOF LEFT JOIN lasting_states d ON d.deal_id = a.deal_id AND a.activity_timestamp >= d.valid_from
LEFT JOIN lasting_profiles u ON u.user_id = a.user_id AND a.activity_timestamp >= u.covers_from
    AND a.activity_timestamp < coalesce(u.valid_to, 'infinity'::TIMESTAMP)
