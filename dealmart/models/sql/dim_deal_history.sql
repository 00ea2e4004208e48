SELECT k.snapshot_sk AS deal_snapshot_sk, deal_id, field_key, COLUMNS('_event$'), v.valid_from, valid_to, is_current
FROM deal_versions v JOIN version_keys k ON k.id = v.deal_id AND k.valid_from = v.valid_from
