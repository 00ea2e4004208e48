WITH islands AS (
    SELECT *, change_no - row_number() OVER (PARTITION BY deal_id, field_key, change_value ORDER BY change_no) AS island
    FROM field_changes
)
SELECT deal_id, field_key, row_number() OVER runs AS run_no, change_value, min(change_time) AS valid_from,
    lead(min(change_time)) OVER runs AS valid_to, count(*) AS folded_rows
FROM islands
GROUP BY deal_id, field_key, change_value, island
WINDOW runs AS (PARTITION BY deal_id, field_key ORDER BY min(change_no))
