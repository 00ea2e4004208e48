WITH efforts AS (
    SELECT status, first_change_at, count(activity_id) AS deal_touches,
        date_diff('second', first_change_at, min(activity_timestamp)) AS wait
    FROM deal_outcomes o
    LEFT JOIN (SELECT * FROM stg_activities WHERE is_done = 1) a ON a.deal_id = o.deal_id
        AND activity_timestamp >= first_change_at AND activity_timestamp <= coalesce(closed_at, 'infinity'::TIMESTAMP)
    GROUP BY o.deal_id, status, first_change_at
)
SELECT status, date_trunc('month', first_change_at)::DATE AS start_month, count(*) AS deals,
    count(wait) AS touched_deals,
    sum(deal_touches)::BIGINT AS touches, avg(deal_touches) AS mean_touches,
    list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS median_first_touch_seconds
FROM efforts
GROUP BY ALL
