WITH paths AS (
    SELECT deal_id, string_agg(stage_id_event::VARCHAR, '>' ORDER BY first_no) AS path
    FROM (
        SELECT deal_id, stage_id_event, min(version_no) AS first_no
        FROM deal_versions
        WHERE stage_id_event IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY deal_id
)
SELECT status, row_number() OVER (PARTITION BY status ORDER BY count(*) DESC, path)::INTEGER AS rank, path,
    count(*) AS deals, count(*) / sum(count(*)) OVER (PARTITION BY status) AS share
FROM paths JOIN deal_outcomes USING (deal_id)
GROUP BY status, path
QUALIFY rank <= 20
