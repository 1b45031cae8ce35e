SELECT person_id, block, 'inspection' AS indicator, 1 AS indicator_ord, inspection_plan AS plan, inspection_actual AS actual, inspection_ach AS ach, CAST(inspection_ach AS VARCHAR) || '%' AS ach_text, CASE WHEN inspection_ach >= 100 THEN '#4CAF50' WHEN inspection_ach >= 75 THEN '#FFC107' WHEN inspection_ach IS NOT NULL THEN '#F44336' END AS band FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'hazard' AS indicator, 2 AS indicator_ord, hazard_plan AS plan, hazard_actual AS actual, hazard_ach AS ach, CAST(hazard_ach AS VARCHAR) || '%' AS ach_text, CASE WHEN hazard_ach >= 100 THEN '#4CAF50' WHEN hazard_ach >= 75 THEN '#FFC107' WHEN hazard_ach IS NOT NULL THEN '#F44336' END AS band FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'flagged' AS indicator, 3 AS indicator_ord, flagged_plan AS plan, flagged_actual AS actual, flagged_ach AS ach, CAST(flagged_ach AS VARCHAR) || '%' AS ach_text, CASE WHEN flagged_ach >= 100 THEN '#4CAF50' WHEN flagged_ach >= 75 THEN '#FFC107' WHEN flagged_ach IS NOT NULL THEN '#F44336' END AS band FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'oak' AS indicator, 4 AS indicator_ord, oak_plan AS plan, oak_actual AS actual, oak_ach AS ach, CAST(oak_ach AS VARCHAR) || '%' AS ach_text, CASE WHEN oak_ach >= 100 THEN '#4CAF50' WHEN oak_ach >= 75 THEN '#FFC107' WHEN oak_ach IS NOT NULL THEN '#F44336' END AS band FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'observation' AS indicator, 5 AS indicator_ord, observation_plan AS plan, observation_actual AS actual, observation_ach AS ach, CAST(observation_ach AS VARCHAR) || '%' AS ach_text, CASE WHEN observation_ach >= 100 THEN '#4CAF50' WHEN observation_ach >= 75 THEN '#FFC107' WHEN observation_ach IS NOT NULL THEN '#F44336' END AS band FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'coaching' AS indicator, 6 AS indicator_ord, coaching_plan AS plan, coaching_actual AS actual, coaching_ach AS ach, CAST(coaching_ach AS VARCHAR) || '%' AS ach_text, CASE WHEN coaching_ach >= 100 THEN '#4CAF50' WHEN coaching_ach >= 75 THEN '#FFC107' WHEN coaching_ach IS NOT NULL THEN '#F44336' END AS band FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'post_event' AS indicator, 7 AS indicator_ord, post_event_plan AS plan, post_event_actual AS actual, post_event_ach AS ach, CAST(post_event_ach AS VARCHAR) || '%' AS ach_text, CASE WHEN post_event_ach >= 100 THEN '#4CAF50' WHEN post_event_ach >= 75 THEN '#FFC107' WHEN post_event_ach IS NOT NULL THEN '#F44336' END AS band FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'real_time' AS indicator, 8 AS indicator_ord, real_time_plan AS plan, real_time_actual AS actual, real_time_ach AS ach, CAST(real_time_ach AS VARCHAR) || '%' AS ach_text, CASE WHEN real_time_ach >= 100 THEN '#4CAF50' WHEN real_time_ach >= 75 THEN '#FFC107' WHEN real_time_ach IS NOT NULL THEN '#F44336' END AS band FROM card WHERE coalesce(inspection_plan, 0) <> 0
