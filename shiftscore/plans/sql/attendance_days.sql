SELECT week_start, block, person_id, absent_days, CAST(7 - absent_days AS INTEGER) AS present_days, absent_days = 0 AS eligible_target, CAST(absent_days AS DOUBLE) AS target_reduction FROM roster
