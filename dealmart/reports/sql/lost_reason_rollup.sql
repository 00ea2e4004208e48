WITH lost AS (
    SELECT o.lost_reason_id AS reason_id, coalesce(z.stage_id, 0) AS stage_id,
        o.closed_at::DATE - o.created_at::DATE AS days,
        coalesce((SELECT min(reason_category) FROM dim_lost_reasons r WHERE r.reason_id = o.lost_reason_id), 'Unknown')
            AS reason_category
    FROM deal_outcomes o JOIN closing_versions z USING (deal_id)
    WHERE o.status = 'lost'
)
SELECT (3 - grouping(reason_category) - grouping(reason_id) - grouping(stage_id))::INTEGER AS level,
    reason_category, reason_id, stage_id, count(*) AS deals, count(*) / (SELECT count(*) FROM lost) AS share,
    avg(days) AS mean_days
FROM lost
GROUP BY ROLLUP (reason_category, reason_id, stage_id)
HAVING count(*) > 0
