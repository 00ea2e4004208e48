WITH deals AS (
    SELECT deal_id, count(DISTINCT field_key) AS fields_edited
    FROM stg_deal_changes
    WHERE deal_id IS NOT NULL AND change_time IS NOT NULL
    GROUP BY deal_id
), newest AS (
    SELECT deal_id,
        arg_max(change_value, change_no) FILTER (field_key = 'channel') AS channel,
        arg_max(change_value, change_no) FILTER (field_key = 'deal_value') AS amount,
        arg_max(change_value, change_no) FILTER (field_key = 'title') AS title,
        arg_max(change_value, change_no) FILTER (field_key = 'note') AS note
    FROM field_changes
    WHERE change_value <> ''
    GROUP BY deal_id
)
SELECT deal_id, channel,
    (SELECT min(option_label) FROM stg_fields WHERE field_key = 'channel' AND option_id = channel) AS channel_label,
    CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+') THEN try_cast(amount AS BIGINT) END AS deal_value,
    title, note, fields_edited
FROM deals LEFT JOIN newest USING (deal_id)
