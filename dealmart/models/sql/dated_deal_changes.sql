-- The staged audit log, with the day on which each row was loaded.
SELECT i.wide AS deal_id, t.parsed_at AS change_time, lower(c.changed_field_key) AS field_key,
    trim(c.new_value, ' ') AS change_value, c.load_date
FROM raw_deal_changes c
LEFT JOIN readable_integers i ON i.text = trim(c.deal_id, ' ')
LEFT JOIN readable_times t ON t.text = trim(c.change_time, ' ')
