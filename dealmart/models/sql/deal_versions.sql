-- Every version of every deal, with both its own event and the state filled in up to it.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY deal_id
        ORDER BY valid_from, field_key NULLS FIRST, add_time_event NULLS FIRST,
            coalesce(stage_id_event, user_id_event, lost_reason_id_event) NULLS FIRST
    ) AS version_no
    FROM deal_events
), filled AS (
    SELECT *, lead(valid_from) OVER deal AS valid_to,
        last_value(add_time_event IGNORE NULLS) OVER deal AS created_at,
        last_value(stage_id_event IGNORE NULLS) OVER deal AS stage_id,
        last_value(user_id_event IGNORE NULLS) OVER deal AS owner_id,
        last_value(lost_reason_id_event IGNORE NULLS) OVER deal AS lost_reason_id,
        count(stage_id_event) OVER deal AS stage_events,
        count(user_id_event) OVER deal AS owner_events
    FROM numbered
    WINDOW deal AS (PARTITION BY deal_id ORDER BY version_no)
)
SELECT *, (valid_to IS NULL)::INTEGER AS is_current,
    CASE WHEN lost_reason_id IS NOT NULL THEN 'lost' WHEN stage_id = 10 THEN 'won' ELSE 'open' END AS status
FROM filled
