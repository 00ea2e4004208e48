-- The changes that give a deal a readable amount.
SELECT deal_id, change_time AS valid_from, field_key, wide AS amount_event
FROM field_changes JOIN readable_integers ON text = change_value
WHERE field_key = 'deal_value'
