-- The user versions that are in force at some time.
SELECT * FROM user_versions WHERE valid_to IS DISTINCT FROM valid_from
