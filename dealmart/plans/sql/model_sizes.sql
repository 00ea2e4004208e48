-- The rows and null cells of each model.
SELECT model, row_count, coalesce(null_cells, 0)::BIGINT AS null_cells
FROM (
    SELECT 'stg_users', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM stg_users)
    UNION ALL SELECT 'stg_activities', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM stg_activities)
    UNION ALL SELECT 'stg_activity_types', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM stg_activity_types)
    UNION ALL SELECT 'stg_deal_changes', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM stg_deal_changes)
    UNION ALL SELECT 'stg_stages', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM stg_stages)
    UNION ALL SELECT 'stg_fields', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM stg_fields)
    UNION ALL SELECT 'dim_activity_types', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM dim_activity_types)
    UNION ALL SELECT 'dim_fields', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM dim_fields)
    UNION ALL SELECT 'dim_stages', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM dim_stages)
    UNION ALL SELECT 'dim_lost_reasons', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM dim_lost_reasons)
    UNION ALL SELECT 'dim_users', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM dim_users)
    UNION ALL SELECT 'dim_deal_history', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM dim_deal_history)
    UNION ALL SELECT 'fact_activities', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM fact_activities)
    UNION ALL SELECT 'fact_deals', count(*), sum(list_sum([*COLUMNS(*)]))
        FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM fact_deals)
) sizes(model, row_count, null_cells)
