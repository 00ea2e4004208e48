-- The deal versions that are in force at some time; `ends_at` is never null.
SELECT *, coalesce(valid_to, 'infinity'::TIMESTAMP) AS ends_at
FROM deal_versions
WHERE valid_to IS DISTINCT FROM valid_from
