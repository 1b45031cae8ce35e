SELECT week_key, person_id, block, department, 'inspection' AS indicator, inspection_plan AS plan, inspection_actual AS actual, CAST(inspection_plan - inspection_actual AS BIGINT) AS remaining FROM card WHERE inspection_plan > inspection_actual
UNION ALL SELECT week_key, person_id, block, department, 'hazard' AS indicator, hazard_plan AS plan, hazard_actual AS actual, CAST(hazard_plan - hazard_actual AS BIGINT) AS remaining FROM card WHERE hazard_plan > hazard_actual
UNION ALL SELECT week_key, person_id, block, department, 'flagged' AS indicator, flagged_plan AS plan, flagged_actual AS actual, CAST(flagged_plan - flagged_actual AS BIGINT) AS remaining FROM card WHERE flagged_plan > flagged_actual
UNION ALL SELECT week_key, person_id, block, department, 'oak' AS indicator, oak_plan AS plan, oak_actual AS actual, CAST(oak_plan - oak_actual AS BIGINT) AS remaining FROM card WHERE oak_plan > oak_actual
UNION ALL SELECT week_key, person_id, block, department, 'observation' AS indicator, observation_plan AS plan, observation_actual AS actual, CAST(observation_plan - observation_actual AS BIGINT) AS remaining FROM card WHERE observation_plan > observation_actual
UNION ALL SELECT week_key, person_id, block, department, 'coaching' AS indicator, coaching_plan AS plan, coaching_actual AS actual, CAST(coaching_plan - coaching_actual AS BIGINT) AS remaining FROM card WHERE coaching_plan > coaching_actual
UNION ALL SELECT week_key, person_id, block, department, 'post_event' AS indicator, post_event_plan AS plan, post_event_actual AS actual, CAST(post_event_plan - post_event_actual AS BIGINT) AS remaining FROM card WHERE post_event_plan > post_event_actual
UNION ALL SELECT week_key, person_id, block, department, 'real_time' AS indicator, real_time_plan AS plan, real_time_actual AS actual, CAST(real_time_plan - real_time_actual AS BIGINT) AS remaining FROM card WHERE real_time_plan > real_time_actual
