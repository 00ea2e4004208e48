WITH wins AS (
    SELECT date_trunc('month', valid_from)::DATE AS month, owner_id, count(*) AS won_deals
    FROM closing_versions
    WHERE status = 'won' AND owner_id IS NOT NULL
    GROUP BY ALL
)
SELECT w.month, row_number() OVER (PARTITION BY w.month ORDER BY w.won_deals DESC, w.owner_id)::INTEGER AS rank,
    w.owner_id, u.user_name AS owner_name, w.won_deals, coalesce(p.won_deals, 0) AS previous_won_deals
FROM wins w
LEFT JOIN wins p ON p.owner_id = w.owner_id AND p.month = (w.month - INTERVAL 1 MONTH)::DATE
LEFT JOIN user_versions u ON u.user_id = w.owner_id AND u.is_current = 1
QUALIFY rank <= 10
