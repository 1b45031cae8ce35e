SELECT week_start, block, person_id, CAST(7 - absent_days AS INTEGER) AS present_days, source_tab, updated_at FROM roster
