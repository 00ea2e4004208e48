SELECT user_id, count(*) AS overdue, count(*) FILTER (days <= 7) AS up_to_7_days,
    count(*) FILTER (days BETWEEN 8 AND 30) AS up_to_30_days, count(*) FILTER (days > 30) AS over_30_days,
    min(activity_timestamp) AS oldest_due_at, count(*) FILTER (status = 'open') AS on_open_deals
FROM (SELECT *, DATE '2025-01-01' - activity_timestamp::DATE AS days FROM stg_activities)
LEFT JOIN (SELECT * FROM lasting_states WHERE valid_from <= '2025-01-01' AND ends_at > '2025-01-01') USING (deal_id)
WHERE is_done = 0 AND user_id IS NOT NULL AND activity_timestamp < '2025-01-01'
GROUP BY user_id
