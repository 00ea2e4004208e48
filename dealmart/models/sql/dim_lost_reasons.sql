-- `categories` lists the reporting categories and the exact labels of the lost reasons in each.
WITH categories(category, members) AS (
    VALUES ('Product', ['Product Mismatch', 'Feature Gap']),
        ('Market', ['Pricing Issues', 'Customer Not Ready', 'Budget Frozen']),
        ('Process', ['Duplicate Entry', 'Unreachable Customer', 'Went Silent'])
)
SELECT try_cast(option_id AS INTEGER) AS reason_id, option_label AS reason_label,
    coalesce(category, 'Other') AS reason_category
FROM stg_fields LEFT JOIN categories ON list_contains(members, option_label)
WHERE field_key = 'lost_reason' AND regexp_full_match(option_id, ' *[+-]?[0-9]+ *') AND reason_id IS NOT NULL
