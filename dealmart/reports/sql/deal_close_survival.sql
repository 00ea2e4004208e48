WITH durations AS (
    SELECT status, coalesce(closed_at, max(last_change_at) OVER ())::DATE - first_change_at::DATE AS days
    FROM deal_outcomes
), counted AS (
    SELECT days, sum(count(*)) OVER (ORDER BY days DESC)::BIGINT AS at_risk, count(*) FILTER (status = 'won') AS won,
        count(*) FILTER (status = 'lost') AS lost, count(*) FILTER (status = 'open') AS censored
    FROM durations
    GROUP BY days
)
SELECT *, product(1 - (won + lost) / at_risk) OVER (ORDER BY days) AS still_open FROM counted
