WITH entries AS (
    SELECT deal_id, stage_id_event,
        max(stage_id_event) OVER (PARTITION BY deal_id ORDER BY version_no DESC) > stage_id_event AS advanced
    FROM deal_versions
    WHERE stage_id_event IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id, stage_id_event ORDER BY version_no) = 1
)
SELECT stage_id_event AS stage_id, count(*) AS deals_entered, count(*) FILTER (advanced) AS deals_advanced,
    count(*) FILTER (status = 'won') AS deals_won, count(*) FILTER (status = 'lost') AS deals_lost,
    deals_advanced / deals_entered AS advance_rate, deals_won / nullif(deals_won + deals_lost, 0) AS win_rate
FROM entries JOIN deal_outcomes USING (deal_id)
GROUP BY stage_id_event
