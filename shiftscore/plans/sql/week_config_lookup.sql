SELECT week_key, week_start, window_start_ts, window_end_ts, updated_at FROM week_config WHERE id = 1
