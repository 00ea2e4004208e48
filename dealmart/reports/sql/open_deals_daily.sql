WITH deal_days AS (
    SELECT *, unnest(generate_series(
        greatest(valid_from, '2023-01-01')::DATE, least(ends_at, '2024-12-31')::DATE, INTERVAL 1 DAY
    ))::DATE AS day
    FROM lasting_states
    WHERE status = 'open'
)
SELECT day, coalesce(stage_id, 0) AS stage_id, count(*) AS open_deals, count(*) - count(owner_id) AS unowned_deals,
    avg(day - created_at::DATE) AS mean_age_days
FROM deal_days
WHERE day + TIME '23:59:59' < ends_at
GROUP BY ALL
