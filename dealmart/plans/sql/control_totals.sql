-- Per history and fact, the sum of its version lengths, running counts and link ages. Null terms count as 0.
SELECT table_name, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'dim_users', sum(date_diff('second', valid_from, valid_to)) FROM dim_users
    UNION ALL SELECT 'dim_deal_history', sum(date_diff('second', valid_from, valid_to)) FROM dim_deal_history
    UNION ALL SELECT 'fact_activities', sum(list_sum([user_done_activity_count,
        date_diff('second', deal_valid_from, activity_timestamp),
        date_diff('second', user_valid_from, activity_timestamp)])) FROM fact_activities
    UNION ALL SELECT 'fact_deals', sum(list_sum([changed_staged_count, changed_users_count, day_in_pipeline,
        date_diff('second', user_valid_from, valid_from)])) FROM fact_deals
) totals(table_name, total)
