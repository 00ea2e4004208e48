SELECT deal_id, field_key, COLUMNS('_event$'), valid_from,
    row_number() OVER (PARTITION BY deal_id ORDER BY version_no DESC) AS recency
FROM deal_versions
QUALIFY recency <= 3
