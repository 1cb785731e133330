SELECT * EXCLUDE (raw, is_clean) FROM typed
