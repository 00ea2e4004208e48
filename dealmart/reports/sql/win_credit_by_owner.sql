WITH holdings AS (
    SELECT deal_id, owner_id, sum(date_diff('second', valid_from, valid_to)) AS held
    FROM lasting_states
    WHERE status = 'open' AND owner_id IS NOT NULL
        AND deal_id IN (SELECT deal_id FROM deal_outcomes WHERE status = 'won')
    GROUP BY ALL
), shares AS (
    SELECT *, held / sum(held) OVER (PARTITION BY deal_id) AS share, count(*) OVER (PARTITION BY deal_id) AS holders
    FROM holdings
)
SELECT owner_id, count(*) AS deals, count(*) FILTER (holders = 1) AS sole_deals, sum(held)::BIGINT AS held_seconds,
    sum(share) AS credit
FROM shares
GROUP BY owner_id
