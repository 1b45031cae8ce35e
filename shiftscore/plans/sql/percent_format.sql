SELECT person_id, block, 'inspection_ach' AS column_name, CASE WHEN inspection_ach IS NULL THEN '' ELSE CAST(inspection_ach AS VARCHAR) || '%' END AS text FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'hazard_ach' AS column_name, CASE WHEN hazard_ach IS NULL THEN '' ELSE CAST(hazard_ach AS VARCHAR) || '%' END AS text FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'flagged_ach' AS column_name, CASE WHEN flagged_ach IS NULL THEN '' ELSE CAST(flagged_ach AS VARCHAR) || '%' END AS text FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'oak_ach' AS column_name, CASE WHEN oak_ach IS NULL THEN '' ELSE CAST(oak_ach AS VARCHAR) || '%' END AS text FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'observation_ach' AS column_name, CASE WHEN observation_ach IS NULL THEN '' ELSE CAST(observation_ach AS VARCHAR) || '%' END AS text FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'coaching_ach' AS column_name, CASE WHEN coaching_ach IS NULL THEN '' ELSE CAST(coaching_ach AS VARCHAR) || '%' END AS text FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'post_event_ach' AS column_name, CASE WHEN post_event_ach IS NULL THEN '' ELSE CAST(post_event_ach AS VARCHAR) || '%' END AS text FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'real_time_ach' AS column_name, CASE WHEN real_time_ach IS NULL THEN '' ELSE CAST(real_time_ach AS VARCHAR) || '%' END AS text FROM card WHERE coalesce(inspection_plan, 0) <> 0
UNION ALL SELECT person_id, block, 'total_ach' AS column_name, CASE WHEN total_ach IS NULL THEN '' ELSE CAST(total_ach AS VARCHAR) || '%' END AS text FROM card WHERE coalesce(inspection_plan, 0) <> 0
