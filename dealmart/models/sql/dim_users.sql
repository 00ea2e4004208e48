SELECT k.snapshot_sk AS user_snapshot_sk, v.* EXCLUDE (covers_from)
FROM user_versions v JOIN version_keys k ON k.id = v.user_id AND k.valid_from = v.valid_from
