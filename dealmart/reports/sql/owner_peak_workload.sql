WITH bookings AS (
    SELECT owner_id, unnest([valid_from, valid_to]) AS time, unnest([1, -1]) AS gained
    FROM lasting_states
    WHERE status = 'open' AND owner_id IS NOT NULL
), loads AS (
    SELECT owner_id, time, sum(gained) OVER (PARTITION BY owner_id ORDER BY time)::BIGINT AS held
    FROM bookings
    WHERE time IS NOT NULL
)
SELECT owner_id, max(held) AS peak_deals, first(time ORDER BY held DESC, time) AS peak_at,
    arg_max(held, time) AS current_deals
FROM loads
GROUP BY owner_id
