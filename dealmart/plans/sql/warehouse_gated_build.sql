WITH failed AS (
    SELECT model, sum(failures)::BIGINT AS failures FROM assertion_failures GROUP BY model
), upstream(model, sources) AS (
    VALUES ('dim_users', ['stg_users']), ('dim_deal_history', ['stg_deal_changes']),
        ('dim_activity_types', ['stg_activity_types']), ('dim_fields', ['stg_fields']),
        ('dim_lost_reasons', ['stg_fields']), ('dim_stages', ['stg_stages', 'stg_fields']),
        ('fact_activities', ['stg_activities', 'stg_users', 'stg_deal_changes', 'stg_activity_types']),
        ('fact_deals', ['stg_users', 'stg_deal_changes', 'stg_fields', 'stg_stages'])
), skipped AS (
    SELECT DISTINCT u.model, true AS is_skipped FROM upstream u JOIN failed f ON list_contains(u.sources, f.model)
)
SELECT model, CASE WHEN f.failures > 0 THEN 'failed' WHEN is_skipped THEN 'skipped' ELSE 'built' END AS status,
    coalesce(f.failures, 0) AS failures, if(is_skipped, NULL, s.row_count) AS row_count,
    NOT EXISTS (SELECT * FROM failed) AS run_passed
FROM model_sizes s LEFT JOIN failed f USING (model) LEFT JOIN skipped USING (model)
