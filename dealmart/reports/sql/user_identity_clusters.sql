WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, nullif(email, '') AS email FROM stg_users
), reachable(user_id, other_id) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT r.user_id, b.user_id FROM reachable r JOIN uses a ON a.user_id = r.other_id JOIN uses b ON b.email = a.email
)
SELECT r.user_id, min(other_id) AS cluster_id, count(DISTINCT other_id) AS cluster_users,
    count(DISTINCT email) AS cluster_emails
FROM reachable r JOIN uses ON uses.user_id = other_id
GROUP BY r.user_id
