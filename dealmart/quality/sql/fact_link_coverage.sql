WITH uses(link, no_value, known, has_version) AS (
    SELECT 'activity_deal', deal_id IS NULL, deal_id IN (SELECT deal_id FROM deal_events), deal_valid_from IS NOT NULL
    FROM activity_context
    UNION ALL
    SELECT 'activity_user', user_id IS NULL, user_id IN (SELECT user_id FROM user_versions), user_valid_from IS NOT NULL
    FROM activity_context
    UNION ALL
    SELECT 'activity_type', activity_type_label IS NULL,
        activity_type_label IN (SELECT activity_type_key FROM dim_activity_types), true
    FROM activity_context
    UNION ALL
    SELECT 'change_field', field_key IS NULL, field_key IN (SELECT field_key FROM dim_fields), true FROM deal_events
    UNION ALL
    SELECT 'change_owner', user_id_event IS NULL, user_id_event IN (SELECT user_id FROM user_versions), true
    FROM deal_events
    UNION ALL
    SELECT 'change_stage', stage_id_event IS NULL, stage_id_event IN (SELECT stage_id FROM dim_stages), true
    FROM deal_events
    UNION ALL
    SELECT 'change_reason', lost_reason_id_event IS NULL,
        lost_reason_id_event IN (SELECT reason_id FROM dim_lost_reasons), true
    FROM deal_events
)
SELECT link, count(u.no_value) AS source_rows, count(*) FILTER (u.no_value) AS no_value,
    count(*) FILTER (NOT u.no_value AND known IS NOT TRUE) AS unknown_value,
    count(*) FILTER (known AND NOT has_version) AS no_version, count(*) FILTER (known AND has_version) AS linked,
    linked / nullif(count(*) FILTER (NOT u.no_value), 0) AS linked_share
FROM unnest([
    'activity_deal', 'activity_user', 'activity_type', 'change_field', 'change_owner', 'change_stage', 'change_reason'
]) links(link)
LEFT JOIN uses u USING (link)
GROUP BY link
