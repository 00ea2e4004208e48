SELECT stage_id, if(ending = 'moved', next_stage_id::VARCHAR, ending) AS target, count(*) AS transitions,
    count(DISTINCT deal_id) AS deals, count(*) / sum(count(*)) OVER (PARTITION BY stage_id) AS share,
    avg(seconds) AS mean_seconds
FROM deal_stage_stays
WHERE ending <> 'ongoing'
GROUP BY stage_id, target
