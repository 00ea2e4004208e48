-- Each distinct trimmed id text that spells a 64-bit integer; `narrow` is null beyond 32 bits.
SELECT text, try_cast(text AS BIGINT) AS wide, try_cast(text AS INTEGER) AS narrow
FROM (
    SELECT DISTINCT trim(cell, ' ') AS text
    FROM (
        SELECT unnest([deal_id, new_value]) AS cell FROM raw_deal_changes
        UNION ALL SELECT unnest([activity_id, assigned_to_user, deal_id]) FROM raw_activity
        UNION ALL SELECT id FROM raw_users
        UNION ALL SELECT id FROM raw_activity_types
        UNION ALL SELECT stage_id FROM raw_stages
    )
)
WHERE regexp_full_match(text, '[+-]?[0-9]+') AND wide IS NOT NULL
