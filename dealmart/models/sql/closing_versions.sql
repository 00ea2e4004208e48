-- For each won or lost deal, the first version of its final unbroken run with that status.
WITH last_other AS (
    SELECT v.deal_id, coalesce(max(v.version_no) FILTER (v.status <> c.status), 0) AS version_no
    FROM deal_versions v JOIN deal_versions c ON c.deal_id = v.deal_id AND c.is_current = 1 AND c.status <> 'open'
    GROUP BY v.deal_id
)
SELECT v.* FROM deal_versions v JOIN last_other o ON v.deal_id = o.deal_id AND v.version_no = o.version_no + 1
