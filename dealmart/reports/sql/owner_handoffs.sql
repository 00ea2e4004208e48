WITH steps AS (
    SELECT deal_id, valid_from, lag(owner_id) OVER (PARTITION BY deal_id ORDER BY version_no) AS from_owner_id,
        owner_id AS to_owner_id
    FROM deal_versions
)
SELECT from_owner_id, to_owner_id, count(*) AS handoffs, count(DISTINCT deal_id) AS deals,
    count(DISTINCT deal_id) FILTER (status = 'won') AS won_deals,
    count(DISTINCT deal_id) FILTER (status = 'lost') AS lost_deals, max(valid_from) AS last_handoff_at
FROM steps JOIN deal_outcomes USING (deal_id)
WHERE from_owner_id <> to_owner_id
GROUP BY ALL
