SELECT deal_id, last(amount_event ORDER BY valid_from, amount_event) FILTER (valid_from <= '2024-12-11') AS old_amount,
    last(amount_event ORDER BY valid_from, amount_event) AS new_amount,
    count(*) FILTER (valid_from > '2024-12-11') AS edits, max(valid_from) AS last_edit_at
FROM amount_events
WHERE valid_from <= '2025-01-01'
GROUP BY deal_id
HAVING old_amount IS DISTINCT FROM new_amount
