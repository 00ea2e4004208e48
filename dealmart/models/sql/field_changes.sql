-- The changes of each field of each deal, numbered.
SELECT *, row_number() OVER (PARTITION BY deal_id, field_key ORDER BY change_time,
    change_value NULLS FIRST) AS change_no
FROM stg_deal_changes
WHERE deal_id IS NOT NULL AND change_time IS NOT NULL AND field_key IS NOT NULL
