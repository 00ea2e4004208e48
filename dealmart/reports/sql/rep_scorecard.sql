SELECT user_id, user_name, email, activities, done_activities, done_activities / nullif(activities, 0) AS done_rate,
    deals_touched, open_deals, won_deals, lost_deals, won_deals / nullif(won_deals + lost_deals, 0) AS win_rate
FROM (
    SELECT u.user_id, user_name, email, count(activity_id) AS activities,
        count(*) FILTER (is_done = 1) AS done_activities,
        count(DISTINCT deal_id) AS deals_touched
    FROM user_versions u LEFT JOIN stg_activities USING (user_id)
    WHERE is_current = 1
    GROUP BY ALL
) JOIN (
    SELECT user_id, count(*) FILTER (status = 'open') AS open_deals, count(*) FILTER (status = 'won') AS won_deals,
        count(*) FILTER (status = 'lost') AS lost_deals
    FROM user_versions LEFT JOIN deal_outcomes ON owner_id = user_id
    WHERE is_current = 1
    GROUP BY ALL
) USING (user_id)
