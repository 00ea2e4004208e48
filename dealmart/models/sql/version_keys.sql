-- A surrogate key for each user or deal id and time. Any value will do that is not 0 and tells versions apart.
SELECT id, valid_from, row_number() OVER (ORDER BY id, valid_from) AS snapshot_sk
FROM (SELECT user_id, modified_at FROM stg_users UNION SELECT deal_id, change_time
    FROM stg_deal_changes) v(id, valid_from)
WHERE id IS NOT NULL AND valid_from IS NOT NULL
