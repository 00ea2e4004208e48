SELECT i.narrow AS stage_id, trim(s.stage_name, ' ') AS stage_name
FROM raw_stages s
LEFT JOIN readable_integers i ON i.text = trim(s.stage_id, ' ')
