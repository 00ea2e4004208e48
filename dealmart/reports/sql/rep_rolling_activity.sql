WITH work AS (
    SELECT user_id, deal_id, is_done, activity_timestamp::DATE AS day FROM stg_activities
)
SELECT d.user_id, d.day, count(*) FILTER (w.day = d.day) AS activities,
    count(*) FILTER (w.day = d.day AND is_done = 1) AS done_activities,
    count(*) FILTER (w.day >= d.day - 6) AS activities_7d, count(*) AS activities_28d,
    count(*) FILTER (is_done = 1) AS done_28d, count(DISTINCT deal_id) AS deals_28d, avg(is_done) AS done_rate_28d
FROM (SELECT DISTINCT user_id, day FROM work) d
JOIN work w ON w.user_id = d.user_id AND w.day BETWEEN d.day - 27 AND d.day
GROUP BY d.user_id, d.day
