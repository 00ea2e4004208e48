-- The changes that have a deal and a time, with typed values.
SELECT deal_id, field_key,
    CASE field_key WHEN 'add_time' THEN t.parsed_at END AS add_time_event,
    CASE field_key WHEN 'stage_id' THEN i.narrow END AS stage_id_event,
    CASE field_key WHEN 'user_id' THEN i.wide END AS user_id_event,
    CASE field_key WHEN 'lost_reason' THEN i.narrow END AS lost_reason_id_event,
    change_time AS valid_from, load_date
FROM dated_deal_changes
LEFT JOIN readable_integers i ON i.text = change_value
LEFT JOIN readable_times t ON t.text = change_value
WHERE deal_id IS NOT NULL AND change_time IS NOT NULL
