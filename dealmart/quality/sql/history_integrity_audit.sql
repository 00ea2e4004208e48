WITH versions AS (
    SELECT 'dim_users' AS dimension, user_id AS entity, valid_from, valid_to, is_current FROM user_versions
    UNION ALL SELECT 'dim_deal_history', deal_id, valid_from, valid_to, is_current FROM deal_versions
), starts AS (
    SELECT dimension, entity, valid_from, count(*) AS tied,
        sum(count(*)) OVER (PARTITION BY dimension, entity)::BIGINT AS entity_rows,
        lead(valid_from) OVER (PARTITION BY dimension, entity ORDER BY valid_from) AS next_start
    FROM versions
    GROUP BY dimension, entity, valid_from
)
SELECT dimension, count(DISTINCT entity) AS entities, count(entity) AS versions,
    count(*) FILTER (is_current = 1) AS current_versions,
    count(*) FILTER (valid_to = valid_from) AS zero_length_versions,
    count(DISTINCT (entity, valid_from)) FILTER (tied > 1) AS shared_keys,
        coalesce(max(entity_rows), 0) AS max_versions,
    count(*) FILTER (valid_to <> valid_from AND valid_to IS DISTINCT FROM next_start) AS broken_intervals
FROM unnest(['dim_users', 'dim_deal_history']) dimensions(dimension)
LEFT JOIN (versions JOIN starts USING (dimension, entity, valid_from)) USING (dimension)
GROUP BY dimension
