SELECT stage_id, date_trunc('quarter', entered_at)::DATE AS quarter, count(seconds) AS ended_stays,
    count(*) - count(seconds) AS ongoing_stays, avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(seconds) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(seconds) + 9) // 10] AS p90_seconds, max(seconds) AS max_seconds
FROM deal_stage_stays
GROUP BY ALL
