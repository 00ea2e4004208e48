WITH islands AS (
    SELECT *, version_no - row_number() OVER (PARTITION BY deal_id, stage_id ORDER BY version_no) AS island
    FROM deal_versions
    WHERE status = 'open' AND stage_id IS NOT NULL
), runs AS (
    SELECT deal_id, stage_id, min(valid_from) AS entered_at, max(version_no) AS last_no
    FROM islands
    GROUP BY deal_id, stage_id, island
)
SELECT r.deal_id, row_number() OVER (PARTITION BY r.deal_id ORDER BY last_no) AS stay_no, r.stage_id, entered_at,
    n.valid_from AS left_at, date_diff('second', entered_at, n.valid_from) AS seconds,
    CASE WHEN n.status IS NULL THEN 'ongoing' WHEN n.status = 'open' THEN 'moved' ELSE n.status END AS ending,
    CASE WHEN n.status <> 'lost' THEN n.stage_id END AS next_stage_id
FROM runs r LEFT JOIN deal_versions n ON n.deal_id = r.deal_id AND n.version_no = r.last_no + 1
