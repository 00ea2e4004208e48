WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY valid_from, field_key, version_no, amount_event) AS step
    FROM (
        SELECT deal_id, valid_from, field_key, version_no, status FROM deal_versions
        WHERE field_key IN ('stage_id', 'lost_reason')
        UNION ALL BY NAME SELECT * FROM amount_events
    )
), compared AS (
    SELECT *, coalesce(lag(status IGNORE NULLS) OVER deal, 'open') AS status_before,
        (lag(amount_event IGNORE NULLS) OVER deal)::HUGEINT AS amount_before
    FROM steps
    WINDOW deal AS (PARTITION BY deal_id ORDER BY step)
), flows(valid_from, flow, gain) AS (
    SELECT valid_from,
        CASE WHEN amount_before IS NULL THEN 'priced'
            WHEN amount_event > amount_before THEN 'raised' ELSE 'lowered' END,
        amount_event - coalesce(amount_before, 0)
    FROM compared WHERE status_before = 'open'
    UNION ALL SELECT valid_from, status, -amount_before FROM compared WHERE status_before = 'open' AND status <> 'open'
    UNION ALL SELECT valid_from, 'reopened', amount_before FROM compared WHERE status_before <> 'open'
        AND status = 'open'
)
SELECT month, (sum(sum(gain)) OVER (ORDER BY month) - sum(gain))::DOUBLE AS opening_value,
    sum(if(flow = 'priced', gain, 0))::DOUBLE AS priced_value,
        sum(if(flow = 'raised', gain, 0))::DOUBLE AS raised_value,
    sum(if(flow = 'reopened', gain, 0))::DOUBLE AS reopened_value,
    sum(if(flow = 'lowered', -gain, 0))::DOUBLE AS lowered_value, sum(if(flow = 'won', -gain, 0))::DOUBLE AS won_value,
    sum(if(flow = 'lost', -gain, 0))::DOUBLE AS lost_value,
        (sum(sum(gain)) OVER (ORDER BY month))::DOUBLE AS closing_value
FROM (SELECT *, date_trunc('month', valid_from)::DATE AS month FROM flows WHERE gain <> 0)
GROUP BY month
