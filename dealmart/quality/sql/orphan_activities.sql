SELECT * FROM (
    SELECT activity_id, user_id, deal_id, activity_timestamp,
        CASE WHEN user_id IS NULL THEN 'missing' WHEN user_id IN (SELECT user_id FROM stg_users) THEN 'ok'
            ELSE 'unknown' END AS user_link,
        CASE WHEN deal_id IS NULL THEN 'missing' WHEN deal_id IN (SELECT deal_id FROM stg_deal_changes) THEN 'ok'
            ELSE 'unknown' END AS deal_link
    FROM stg_activities
)
WHERE user_link <> 'ok' OR deal_link <> 'ok'
