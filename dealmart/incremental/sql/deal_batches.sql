-- The first and last batch that brings a version of each deal.
SELECT deal_id, min(batch) AS first_batch, max(batch) AS last_batch
FROM (SELECT deal_id, 1 + (load_date >= '2024-12-01')::INTEGER + (load_date >= '2024-12-16')::INTEGER AS batch
    FROM deal_events)
GROUP BY deal_id
