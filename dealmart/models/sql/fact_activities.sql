WITH typed AS (
    SELECT a.*, coalesce(t.activity_type_id, 0) AS activity_type_id
    FROM activity_context a LEFT JOIN dim_activity_types t ON t.activity_type_key = a.activity_type_label
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY activity_timestamp NULLS FIRST, activity_id, deal_id NULLS FIRST, activity_type_id, is_done
    ) AS place
    FROM typed
)
SELECT activity_id, coalesce(d.snapshot_sk, 0) AS deal_snapshot_sk, deal_id,
    coalesce(u.snapshot_sk, 0) AS user_snapshot_sk, user_id, activity_type_id, is_done,
    place AS user_total_activity_count,
    sum(is_done) OVER (PARTITION BY user_id ORDER BY place)::BIGINT AS user_done_activity_count,
    activity_timestamp, deal_valid_from, user_valid_from
FROM numbered
LEFT JOIN version_keys d ON d.id = deal_id AND d.valid_from = deal_valid_from
LEFT JOIN version_keys u ON u.id = user_id AND u.valid_from = user_valid_from
