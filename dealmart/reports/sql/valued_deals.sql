-- Every deal's outcome with its latest amount and channel.
SELECT o.*, channel, channel_label, amount
FROM deal_outcomes o
JOIN deal_attributes_wide USING (deal_id)
LEFT JOIN (
    SELECT deal_id, last(amount_event ORDER BY valid_from, amount_event) AS amount FROM amount_events GROUP BY deal_id
) USING (deal_id)
