SELECT date_trunc('month', created_at)::DATE AS cohort_month, horizon_days, count(*) AS cohort_deals,
    count(*) FILTER (status = 'won' AND days <= horizon_days) AS won,
    count(*) FILTER (status = 'lost' AND days <= horizon_days) AS lost,
    cohort_deals - won - lost AS not_closed, won / cohort_deals AS won_share
FROM (
    SELECT *, closed_at::DATE - created_at::DATE AS days, unnest([30, 60, 90, 180, 365]) AS horizon_days
    FROM deal_outcomes
)
WHERE created_at IS NOT NULL
GROUP BY cohort_month, horizon_days
